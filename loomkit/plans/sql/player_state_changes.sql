-- Season-over-season activity change per player over the cumulative snapshots.
WITH d AS (SELECT DISTINCT player_name, season FROM player_seasons),
     f AS (SELECT player_name, min(season) AS first_season FROM d GROUP BY player_name),
     s AS (SELECT player_name, unnest(generate_series(first_season, (SELECT max(season) FROM player_seasons))) AS season FROM f),
     a AS (SELECT s.player_name, s.season, d.season IS NOT NULL AS is_active
           FROM s LEFT JOIN d ON s.player_name = d.player_name AND s.season = d.season),
     l AS (SELECT *, lag(is_active) OVER (PARTITION BY player_name ORDER BY season) AS prev FROM a)
SELECT player_name, CAST(season AS INTEGER) AS season,
       CASE WHEN prev IS NULL THEN 'New'
            WHEN prev AND is_active THEN 'Continued Playing'
            WHEN prev AND NOT is_active THEN 'Retired'
            WHEN NOT prev AND is_active THEN 'Returned from Retirement'
            ELSE 'Stayed Retired' END AS player_state
FROM l
