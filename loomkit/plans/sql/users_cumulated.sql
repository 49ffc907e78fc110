-- Each user's distinct active UTC days up to 2023-03-31.
SELECT user_id, list(DISTINCT d ORDER BY d) AS dates_active, DATE '2023-03-31' AS date
FROM (SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM web_events
      WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
WHERE d <= DATE '2023-03-31'
GROUP BY user_id
