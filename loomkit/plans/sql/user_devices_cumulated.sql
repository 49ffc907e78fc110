-- Active UTC days per user and browser type up to 2023-03-31.
WITH dv AS (SELECT DISTINCT * FROM devices)
SELECT e.user_id, dv.browser_type, list(DISTINCT CAST(timezone('UTC', e.event_time) AS DATE) ORDER BY CAST(timezone('UTC', e.event_time) AS DATE)) AS device_activity_datelist,
       DATE '2023-03-31' AS date
FROM web_events e JOIN dv ON e.device_id = dv.device_id
WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL AND CAST(timezone('UTC', e.event_time) AS DATE) <= DATE '2023-03-31'
GROUP BY e.user_id, dv.browser_type
