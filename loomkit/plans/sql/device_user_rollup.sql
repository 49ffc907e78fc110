-- Per device: users, total hits and hits of the busiest user.
WITH p AS (SELECT user_id, device_id, count(*) AS n FROM web_events
           WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2)
SELECT device_id, count(DISTINCT user_id) AS num_users, CAST(sum(n) AS BIGINT) AS total_hits, max(n) AS max_user_hits
FROM p GROUP BY device_id
