-- One vertex per player from the box scores (repeated box-score rows are identical, so DISTINCT keeps one).
WITH d AS (SELECT DISTINCT * FROM game_details WHERE player_id IS NOT NULL)
SELECT CAST(player_id AS VARCHAR) AS identifier,
       'player' AS type,
       MAP {
         'player_name': max(player_name),
         'number_of_games': CAST(count(DISTINCT game_id) AS VARCHAR),
         'total_points': CAST(CAST(round(coalesce(sum(pts), 0)) AS BIGINT) AS VARCHAR),
         'teams': '[' || coalesce(array_to_string(list_sort(list(DISTINCT team_id) FILTER (WHERE team_id IS NOT NULL)), ','), '') || ']'
       } AS properties
FROM d
GROUP BY player_id
