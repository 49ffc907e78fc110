-- Month-to-date hits per user on 2023-03-31 by day of month, NULL on days without hits.
WITH h AS (SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d, count(*) AS n FROM web_events
           WHERE user_id IS NOT NULL AND CAST(timezone('UTC', event_time) AS DATE) BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'
           GROUP BY 1, 2),
     m AS (SELECT user_id, map_from_entries(list(struct_pack(k := day(d), v := n))) AS mp, min(d) AS first_found_date FROM h GROUP BY user_id)
SELECT user_id, list_transform(generate_series(1, 31), lambda i: mp[i]) AS hit_array, DATE '2023-03-01' AS month_start,
       first_found_date, DATE '2023-03-31' AS date_partition
FROM m
