-- The verdict on every calendar day of the hit log, and on the hits without a date.
WITH h AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, url IS NULL OR host IS NULL AS incomplete
           FROM web_events),
     c AS (SELECT event_date, count(*) AS hits, count(*) FILTER (incomplete) AS incomplete FROM h GROUP BY event_date),
     d AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM c),
     a AS (SELECT d.event_date, coalesce(c.hits, 0) AS hits, c.incomplete / c.hits AS incomplete_share FROM d LEFT JOIN c USING (event_date)),
     e AS (SELECT a.*, (SELECT avg(b.hits) FROM a b WHERE b.event_date BETWEEN a.event_date - 7 AND a.event_date - 1) AS expected_hits FROM a
           UNION ALL
           SELECT event_date, hits, incomplete / hits, NULL FROM c WHERE event_date IS NULL),
     r AS (SELECT *, CASE WHEN event_date IS NULL THEN 'no_date' WHEN hits = 0 THEN 'empty'
                          WHEN hits < expected_hits / 2 OR hits > expected_hits * 2 THEN 'volume'
                          WHEN incomplete_share > 0.05 THEN 'incomplete' END AS reason FROM e)
SELECT event_date, hits, expected_hits, incomplete_share, CASE WHEN reason IS NULL THEN 'published' ELSE 'held' END AS status, reason
FROM r
