-- Per user: devices used, total hits and hits on the busiest device.
WITH p AS (SELECT user_id, device_id, count(*) AS n FROM web_events
           WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, count(DISTINCT device_id) AS num_devices, CAST(sum(n) AS BIGINT) AS total_hits, max(n) AS max_device_hits
FROM p GROUP BY user_id
