-- Daily match trend, with the days before each day looked up again for the trailing figures.
WITH m AS (SELECT match_id, CAST(completion_date AT TIME ZONE 'UTC' AS DATE) AS day,
                  CASE WHEN regexp_matches(match_duration, '^PT[0-9]') AND regexp_full_match(match_duration, 'PT([0-9]+H)?([0-9]+M)?([0-9]+(\.[0-9]+)?S)?')
                       THEN coalesce(try_cast(regexp_extract(match_duration, '([0-9]+)H', 1) AS DOUBLE), 0) * 60
                          + coalesce(try_cast(regexp_extract(match_duration, '([0-9]+)M', 1) AS DOUBLE), 0)
                          + coalesce(try_cast(regexp_extract(match_duration, '([0-9.]+)S', 1) AS DOUBLE), 0) / 60 END AS minutes
           FROM matches WHERE completion_date IS NOT NULL),
     d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM m),
     c AS (SELECT d.day, count(m.match_id) AS matches, avg(m.minutes) AS avg_minutes FROM d LEFT JOIN m USING (day) GROUP BY d.day),
     p AS (SELECT DISTINCT m.day, t.player_gamertag FROM m JOIN match_details t ON t.match_id = m.match_id
           WHERE t.player_gamertag IS NOT NULL)
SELECT c.day, c.matches,
       (SELECT avg(b.matches) FROM c b WHERE b.day BETWEEN c.day - 6 AND c.day) AS avg_matches_7,
       (SELECT count(*) FROM p WHERE p.day = c.day) AS players,
       (SELECT count(DISTINCT p.player_gamertag) FROM p WHERE p.day BETWEEN c.day - 27 AND c.day) AS players_28,
       c.avg_minutes
FROM c
