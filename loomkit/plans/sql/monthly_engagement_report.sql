-- Monthly engagement with a calendar of months and look-ups of each user's months.
WITH e AS (SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
     u AS (SELECT user_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS hits, count(DISTINCT day) AS days
           FROM e GROUP BY ALL),
     f AS (SELECT user_id, min(month) AS first_month FROM u GROUP BY user_id),
     m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM u),
     a AS (SELECT u.*, f.first_month, b.user_id IS NOT NULL AS was_active
           FROM u JOIN f USING (user_id)
           LEFT JOIN u b ON b.user_id = u.user_id AND b.month = u.month - INTERVAL 1 MONTH),
     l AS (SELECT CAST(u.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS lost FROM u
           WHERE NOT EXISTS (SELECT 1 FROM u n WHERE n.user_id = u.user_id AND n.month = u.month + INTERVAL 1 MONTH)
           GROUP BY ALL),
     t AS (SELECT m.month, count(a.user_id) AS active_users,
                  count(*) FILTER (WHERE a.month = a.first_month) AS new_users,
                  count(*) FILTER (WHERE a.month > a.first_month AND NOT a.was_active) AS returned_users,
                  coalesce(any_value(l.lost), 0) AS lost_users,
                  coalesce(sum(a.days), 0) / date_part('day', last_day(m.month)) AS avg_daily_users, sum(a.hits) AS hits
           FROM m LEFT JOIN a ON a.month = m.month LEFT JOIN l ON l.month = m.month GROUP BY m.month)
SELECT month, active_users, new_users, returned_users, lost_users, avg_daily_users,
       avg_daily_users / nullif(active_users, 0) AS stickiness, hits / nullif(active_users, 0) AS hits_per_user
FROM t
