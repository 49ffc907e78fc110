-- Points by player and team, by player and season, and distinct games won by team.
WITH d AS (SELECT DISTINCT * FROM game_details),
     g AS (SELECT DISTINCT game_id, season, home_team_id, visitor_team_id, home_team_wins FROM games),
     j AS (SELECT d.*, g.season,
                  CASE WHEN (d.team_id = g.home_team_id AND g.home_team_wins = 1)
                         OR (d.team_id = g.visitor_team_id AND g.home_team_wins = 0) THEN d.game_id END AS won_game
           FROM d JOIN g ON d.game_id = g.game_id)
SELECT 'player_team' AS aggregation_level, player_id, team_id, CAST(NULL AS INTEGER) AS season,
       sum(coalesce(CAST(pts AS DOUBLE), 0)) AS total_points, CAST(NULL AS BIGINT) AS games_won
FROM j GROUP BY player_id, team_id
UNION ALL
SELECT 'player_season', player_id, NULL, season, sum(coalesce(CAST(pts AS DOUBLE), 0)), NULL
FROM j GROUP BY player_id, season
UNION ALL
SELECT 'team', NULL, team_id, NULL, sum(coalesce(CAST(pts AS DOUBLE), 0)), count(DISTINCT won_game)
FROM j GROUP BY team_id
