-- Every snapshot as the season steps build it: static text from the earliest season where it is not NULL.
WITH d AS (SELECT DISTINCT * FROM player_seasons),
     b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name, season
                 ORDER BY pts DESC NULLS LAST, gp DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST) AS rn FROM d)
           WHERE rn = 1),
     f AS (SELECT player_name, min(season) AS first_season FROM b GROUP BY player_name),
     s AS (SELECT player_name, unnest(generate_series(first_season, (SELECT max(season) FROM player_seasons))) AS current_season FROM f),
     h AS (SELECT s.player_name, s.current_season,
                  arg_min(b.height, b.season) FILTER (WHERE b.height IS NOT NULL) AS height,
                  arg_min(b.college, b.season) FILTER (WHERE b.college IS NOT NULL) AS college,
                  arg_min(b.country, b.season) FILTER (WHERE b.country IS NOT NULL) AS country,
                  list(struct_pack(season := b.season, gp := b.gp, pts := b.pts, reb := b.reb, ast := b.ast) ORDER BY b.season) AS seasons
           FROM s JOIN b ON s.player_name = b.player_name AND b.season <= s.current_season
           GROUP BY s.player_name, s.current_season)
SELECT player_name, CAST(current_season AS INTEGER) AS current_season, height, college, country, seasons,
       CASE WHEN seasons[-1].pts > 20 THEN 'star' WHEN seasons[-1].pts > 15 THEN 'good'
            WHEN seasons[-1].pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       CAST(current_season - seasons[-1].season AS INTEGER) AS years_since_last_active,
       seasons[-1].season = current_season AS is_active
FROM h
