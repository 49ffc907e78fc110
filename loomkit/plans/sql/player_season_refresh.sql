-- History as of the last season: equal to the one-pass history over all snapshots.
WITH d AS (SELECT DISTINCT * FROM player_seasons),
     b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name, season
                 ORDER BY pts DESC NULLS LAST, gp DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST) AS rn FROM d)
           WHERE rn = 1),
     f AS (SELECT player_name, min(season) AS first_season FROM b GROUP BY player_name),
     s AS (SELECT player_name, unnest(generate_series(first_season, (SELECT max(season) FROM player_seasons))) AS current_season FROM f),
     n AS (SELECT s.player_name, s.current_season, arg_max_null(b.pts, b.season) AS pts, max(b.season) AS last_season
           FROM s JOIN b ON s.player_name = b.player_name AND b.season <= s.current_season
           GROUP BY s.player_name, s.current_season),
     c AS (SELECT player_name, current_season,
                  CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
                  last_season = current_season AS is_active FROM n),
     g AS (SELECT *, CASE WHEN lag(scoring_class) OVER w IS NOT DISTINCT FROM scoring_class
                           AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active
                           AND lag(current_season) OVER w IS NOT NULL THEN 0 ELSE 1 END AS chg
           FROM c WINDOW w AS (PARTITION BY player_name ORDER BY current_season)),
     r AS (SELECT *, sum(chg) OVER (PARTITION BY player_name ORDER BY current_season ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT player_name, any_value(scoring_class) AS scoring_class, any_value(is_active) AS is_active,
       CAST(min(current_season) AS INTEGER) AS start_season, CAST(max(current_season) AS INTEGER) AS end_season,
       CAST((SELECT max(season) FROM player_seasons) AS INTEGER) AS current_season
FROM r GROUP BY player_name, run
