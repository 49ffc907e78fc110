-- Matches per value of each dashboard sheet with the share of the sheet.
WITH s AS (
  SELECT 'team_game' AS sheet, CAST(is_team_game AS VARCHAR) AS value, count(DISTINCT match_id) AS matches FROM matches GROUP BY 2
  UNION ALL SELECT 'match_over', CAST(is_match_over AS VARCHAR), count(DISTINCT match_id) FROM matches GROUP BY 2
  UNION ALL SELECT 'map', mapid, count(DISTINCT match_id) FROM matches GROUP BY 2
  UNION ALL SELECT 'team_game_map', mapid, count(DISTINCT match_id) FROM matches WHERE is_team_game GROUP BY 2
  UNION ALL SELECT 'playlist', playlist_id, count(DISTINCT match_id) FROM matches GROUP BY 2)
SELECT sheet, value, matches, matches / sum(matches) OVER (PARTITION BY sheet) AS share FROM s
