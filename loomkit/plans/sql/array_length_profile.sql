-- Monthly metric rows per array length: user-months grouped by the month's length in days of data.
WITH e AS (SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM web_events WHERE event_time IS NOT NULL),
     last AS (SELECT max(d) AS l FROM e),
     um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', d) AS DATE) AS month_start FROM e WHERE user_id IS NOT NULL)
SELECT CAST(day(least(last_day(month_start), (SELECT l FROM last))) AS INTEGER) AS array_length, count(*) AS num_rows
FROM um GROUP BY 1
