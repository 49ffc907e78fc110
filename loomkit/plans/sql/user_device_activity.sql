-- Hits and sorted distinct hosts per user and device.
SELECT user_id, device_id, count(*) AS event_count, coalesce(list_sort(list(DISTINCT host) FILTER (WHERE host IS NOT NULL)), []) AS hosts
FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2
