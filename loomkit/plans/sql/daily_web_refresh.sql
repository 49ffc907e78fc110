-- The lifecycle states of 2023-03-31.
WITH a AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
     span AS (SELECT min(CAST(timezone('UTC', event_time) AS DATE)) AS f, max(CAST(timezone('UTC', event_time) AS DATE)) AS l FROM web_events),
     f AS (SELECT user_id, min(d) AS first_active_date FROM a GROUP BY user_id),
     s AS (SELECT user_id, first_active_date, CAST(unnest(generate_series(first_active_date, (SELECT l FROM span), INTERVAL 1 DAY)) AS DATE) AS date FROM f),
     j AS (SELECT s.user_id, s.first_active_date, s.date,
                  list(a.d ORDER BY a.d) AS dates_active,
                  max(a.d) AS last_active_date,
                  max(a.d) FILTER (WHERE a.d < s.date) AS prev_active,
                  bool_or(a.d = s.date) AS active
           FROM s JOIN a ON s.user_id = a.user_id AND a.d <= s.date
           GROUP BY s.user_id, s.first_active_date, s.date),
     g AS (SELECT j.*, date - prev_active AS g FROM j),
     states AS (
       SELECT user_id, first_active_date, last_active_date,
              CASE WHEN first_active_date = date THEN 'New'
                   WHEN active AND g = 1 THEN 'Retained' WHEN active THEN 'Resurrected'
                   WHEN g = 1 THEN 'Churned' ELSE 'Stale' END AS daily_active_state,
              CASE WHEN first_active_date = date THEN 'New'
                   WHEN active AND g <= 7 THEN 'Retained' WHEN active THEN 'Resurrected'
                   WHEN g <= 7 THEN 'Retained' WHEN g = 8 THEN 'Churned' ELSE 'Stale' END AS weekly_active_state,
              dates_active, date
       FROM g)
SELECT * FROM states WHERE date = DATE '2023-03-31'
