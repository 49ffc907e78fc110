-- Per user and month the daily hits as a float array up to the month's end or the last day with data.
WITH e AS (SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM web_events WHERE event_time IS NOT NULL),
     last AS (SELECT max(d) AS l FROM e),
     h AS (SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS month_start, day(d) AS dom, count(*) AS n
           FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2, 3),
     m AS (SELECT user_id, month_start, map_from_entries(list(struct_pack(k := dom, v := n))) AS mp FROM h GROUP BY 1, 2)
SELECT user_id, month_start, 'site_hits' AS metric_name,
       list_transform(generate_series(1, day(least(last_day(month_start), (SELECT l FROM last)))),
                      lambda i: CAST(coalesce(mp[i], 0) AS FLOAT)) AS metric_array
FROM m
