-- Seven-day activity bitmap per user and browser type, 2023-03-31 in bit 0.
WITH dv AS (SELECT DISTINCT * FROM devices),
     a AS (SELECT DISTINCT e.user_id, dv.browser_type, DATE '2023-03-31' - CAST(timezone('UTC', e.event_time) AS DATE) AS k
           FROM web_events e JOIN dv ON e.device_id = dv.device_id
           WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL AND CAST(timezone('UTC', e.event_time) AS DATE) <= DATE '2023-03-31'),
     b AS (SELECT user_id, browser_type, CAST(coalesce(sum(CASE WHEN k BETWEEN 0 AND 6 THEN CAST(pow(2, k) AS BIGINT) END), 0) AS BIGINT) AS activity_bits
           FROM a GROUP BY user_id, browser_type)
SELECT user_id, browser_type, activity_bits, CAST(bit_count(activity_bits) AS INTEGER) AS active_days, DATE '2023-03-31' AS date FROM b
