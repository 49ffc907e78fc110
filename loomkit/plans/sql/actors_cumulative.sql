-- Yearly actor snapshots as a naive join of actors and years with the films made so far.
WITH y AS (SELECT actorid, min(year) AS first_year FROM actor_films GROUP BY actorid),
     s AS (SELECT actorid, unnest(generate_series(first_year, (SELECT max(year) FROM actor_films))) AS current_year FROM y),
     fl AS (SELECT s.actorid, s.current_year,
                   list(struct_pack(year := f.year, film := f.film, votes := f.votes, rating := f.rating, filmid := f.filmid)
                        ORDER BY f.year, f.filmid) AS films,
                   max(f.year) AS newest
            FROM s JOIN actor_films f ON s.actorid = f.actorid AND f.year <= s.current_year
            GROUP BY s.actorid, s.current_year),
     ny AS (SELECT actorid, year, avg(rating) AS avg_rating, max(actor) AS actor FROM actor_films GROUP BY actorid, year)
SELECT fl.actorid, CAST(fl.current_year AS INTEGER) AS current_year, ny.actor, fl.films,
       CASE WHEN ny.avg_rating > 8 THEN 'star' WHEN ny.avg_rating > 7 THEN 'good'
            WHEN ny.avg_rating > 6 THEN 'average' ELSE 'bad' END AS quality_class,
       fl.newest = fl.current_year AS is_active
FROM fl JOIN ny ON fl.actorid = ny.actorid AND fl.newest = ny.year
