-- Hits of identified users on the first three days of each month.
WITH e AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start,
       count(*) FILTER (WHERE day(d) = 1) AS num_hits_first_day,
       count(*) FILTER (WHERE day(d) = 2) AS num_hits_second_day,
       count(*) FILTER (WHERE day(d) = 3) AS num_hits_third_day
FROM e GROUP BY 1
