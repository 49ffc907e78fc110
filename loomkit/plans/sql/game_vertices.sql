-- One vertex per game (repeated game rows are identical).
WITH g AS (SELECT DISTINCT * FROM games)
SELECT CAST(game_id AS VARCHAR) AS identifier,
       'game' AS type,
       MAP {
         'pts_home': CAST(CAST(round(pts_home) AS BIGINT) AS VARCHAR),
         'pts_away': CAST(CAST(round(pts_away) AS BIGINT) AS VARCHAR),
         'winning_team': CASE WHEN home_team_wins = 1 THEN CAST(home_team_id AS VARCHAR)
                              WHEN home_team_wins = 0 THEN CAST(visitor_team_id AS VARCHAR) END
       } AS properties
FROM g
