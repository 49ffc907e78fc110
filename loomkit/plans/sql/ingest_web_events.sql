-- Load statistics: per UTC day the valid rows read and the distinct valid rows written; invalid rows under NULL.
WITH t AS (SELECT *, event_time IS NULL OR host IS NULL OR url IS NULL AS bad,
                  CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM web_events),
     r AS (SELECT event_date, count(*) AS rows_read FROM t WHERE NOT bad GROUP BY 1),
     w AS (SELECT event_date, count(*) AS rows_written FROM (SELECT DISTINCT * FROM t WHERE NOT bad) GROUP BY 1)
SELECT r.event_date, r.rows_read, w.rows_written, CAST(0 AS BIGINT) AS rows_quarantined FROM r JOIN w ON r.event_date = w.event_date
UNION ALL
SELECT NULL, count(*), 0, count(*) FROM t WHERE bad HAVING count(*) > 0
