-- Daily totals of identified users' hits on the first three days of each month.
WITH e AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT 'site_hits' AS metric_name, CAST(date_trunc('month', d) AS DATE) AS month_start, d AS date, CAST(count(*) AS DOUBLE) AS total
FROM e WHERE day(d) <= 3 GROUP BY 2, 3
