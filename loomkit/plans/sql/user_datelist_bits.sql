-- 32-day activity bitmap per user with 2023-03-31 in bit 31, and monthly and weekly measures.
WITH a AS (SELECT DISTINCT user_id, DATE '2023-03-31' - CAST(timezone('UTC', event_time) AS DATE) AS k
           FROM web_events WHERE user_id IS NOT NULL AND CAST(timezone('UTC', event_time) AS DATE) <= DATE '2023-03-31'),
     b AS (SELECT user_id, CAST(coalesce(sum(CASE WHEN k BETWEEN 0 AND 31 THEN CAST(pow(2, 31 - k) AS BIGINT) END), 0) AS BIGINT) AS datelist_int,
                  CAST(count(*) FILTER (WHERE k BETWEEN 0 AND 6) AS INTEGER) AS l7,
                  count(*) FILTER (WHERE k BETWEEN 7 AND 13) > 0 AS weekly_active_previous_week
           FROM a GROUP BY user_id)
SELECT user_id, datelist_int, bit_count(datelist_int) > 0 AS monthly_active, CAST(bit_count(datelist_int) AS INTEGER) AS l32,
       l7 > 0 AS weekly_active, l7, weekly_active_previous_week, DATE '2023-03-31' AS date
FROM b
