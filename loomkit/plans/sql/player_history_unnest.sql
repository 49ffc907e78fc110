-- The chosen row of every (player, season): the latest snapshot unnested.
WITH d AS (SELECT DISTINCT * FROM player_seasons),
     b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name, season
                 ORDER BY pts DESC NULLS LAST, gp DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST) AS rn FROM d)
           WHERE rn = 1)
SELECT player_name, season, gp, pts, reb, ast FROM b
