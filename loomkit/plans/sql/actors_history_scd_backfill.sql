-- Runs of equal (quality_class, is_active) per actor over all yearly snapshots.
WITH y AS (SELECT actorid, min(year) AS first_year FROM actor_films GROUP BY actorid),
     s AS (SELECT actorid, unnest(generate_series(first_year, (SELECT max(year) FROM actor_films))) AS current_year FROM y),
     nw AS (SELECT s.actorid, s.current_year, max(f.year) AS newest
            FROM s JOIN actor_films f ON s.actorid = f.actorid AND f.year <= s.current_year GROUP BY 1, 2),
     ny AS (SELECT actorid, year, avg(rating) AS avg_rating, max(actor) AS actor FROM actor_films GROUP BY actorid, year),
     c AS (SELECT nw.actorid, nw.current_year, ny.actor,
                  CASE WHEN ny.avg_rating > 8 THEN 'star' WHEN ny.avg_rating > 7 THEN 'good'
                       WHEN ny.avg_rating > 6 THEN 'average' ELSE 'bad' END AS quality_class,
                  nw.newest = nw.current_year AS is_active
           FROM nw JOIN ny ON nw.actorid = ny.actorid AND nw.newest = ny.year),
     g AS (SELECT *, CASE WHEN lag(quality_class) OVER w IS NOT DISTINCT FROM quality_class
                           AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active
                           AND lag(current_year) OVER w IS NOT NULL THEN 0 ELSE 1 END AS chg
           FROM c WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
     r AS (SELECT *, sum(chg) OVER (PARTITION BY actorid ORDER BY current_year ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT actorid, arg_max(actor, current_year) AS actor, any_value(quality_class) AS quality_class,
       any_value(is_active) AS is_active, CAST(min(current_year) AS INTEGER) AS start_date,
       CAST(max(current_year) AS INTEGER) AS end_date,
       max(current_year) = (SELECT max(year) FROM actor_films) AS is_current
FROM r GROUP BY actorid, run
