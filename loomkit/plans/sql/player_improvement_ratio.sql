-- Newest over first season points for players of the 1998 snapshot.
WITH d AS (SELECT DISTINCT * FROM player_seasons),
     b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name, season
                 ORDER BY pts DESC NULLS LAST, gp DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST) AS rn FROM d)
           WHERE rn = 1 AND season <= 1998),
     e AS (SELECT player_name, CAST(arg_min_null(pts, season) AS DOUBLE) AS first_pts, CAST(arg_max_null(pts, season) AS DOUBLE) AS last_pts
           FROM b GROUP BY player_name)
SELECT player_name, last_pts / CASE WHEN first_pts = 0 THEN 1 ELSE first_pts END AS ratio_most_recent_to_first FROM e
