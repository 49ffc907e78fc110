-- Matches and shares per map name, over all matches and among team games.
WITH n AS (SELECT m.is_team_game, p.name AS map_name FROM matches m LEFT JOIN maps p ON m.mapid = p.mapid),
     s AS (SELECT 'map' AS sheet, map_name FROM n UNION ALL SELECT 'team_game_map', map_name FROM n WHERE is_team_game)
SELECT sheet, map_name, count(*) AS matches, count(*) / sum(count(*)) OVER (PARTITION BY sheet) AS share
FROM s GROUP BY sheet, map_name
