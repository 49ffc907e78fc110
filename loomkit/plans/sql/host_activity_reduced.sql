-- Per host and month the daily hits and distinct visitors as parallel arrays.
WITH e AS (SELECT host, user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM web_events WHERE event_time IS NOT NULL),
     last AS (SELECT max(d) AS l FROM e),
     h AS (SELECT host, CAST(date_trunc('month', d) AS DATE) AS month, day(d) AS dom, count(*) AS n, count(DISTINCT user_id) AS u
           FROM e WHERE host IS NOT NULL GROUP BY 1, 2, 3),
     m AS (SELECT host, month, map_from_entries(list(struct_pack(k := dom, v := n))) AS mn,
                  map_from_entries(list(struct_pack(k := dom, v := u))) AS mu FROM h GROUP BY 1, 2)
SELECT month, host,
       list_transform(generate_series(1, day(least(last_day(month), (SELECT l FROM last)))), lambda i: CAST(coalesce(mn[i], 0) AS INTEGER)) AS hit_array,
       list_transform(generate_series(1, day(least(last_day(month), (SELECT l FROM last)))), lambda i: CAST(coalesce(mu[i], 0) AS INTEGER)) AS unique_visitors
FROM m
