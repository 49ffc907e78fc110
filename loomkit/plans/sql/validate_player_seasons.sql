-- Violation counts of the season table's declared constraints.
SELECT 'not_null' AS "check", 'player_name' AS "column", count(*) FILTER (WHERE player_name IS NULL) AS violations FROM player_seasons
UNION ALL SELECT 'not_null', 'season', count(*) FILTER (WHERE season IS NULL) FROM player_seasons
UNION ALL SELECT 'unique', 'player_name,season', coalesce(sum(n - 1), 0)
          FROM (SELECT count(*) AS n FROM player_seasons GROUP BY player_name, season HAVING count(*) > 1)
UNION ALL SELECT 'format', 'height', count(*) FILTER (WHERE height IS NOT NULL AND NOT regexp_full_match(height, '[0-9]-[0-9]{1,2}')) FROM player_seasons
UNION ALL SELECT 'format', 'draft_year', count(*) FILTER (WHERE draft_year IS NOT NULL AND NOT regexp_full_match(draft_year, '[0-9]{4}|Undrafted')) FROM player_seasons
UNION ALL SELECT 'range', 'pts', count(*) FILTER (WHERE pts IS NOT NULL AND (pts < 0 OR isnan(pts))) FROM player_seasons
