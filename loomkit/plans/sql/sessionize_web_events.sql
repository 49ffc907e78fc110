-- Sessions per user and host: a gap of more than five minutes starts a new one.
WITH e AS (SELECT user_id, host, event_time FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
     l AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS s
           FROM e WINDOW w AS (PARTITION BY user_id, host ORDER BY event_time)),
     r AS (SELECT *, sum(s) OVER (PARTITION BY user_id, host ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT user_id, host, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end, count(*) AS event_count
FROM r GROUP BY user_id, host, sid
