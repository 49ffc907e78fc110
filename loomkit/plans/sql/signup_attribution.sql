-- Channels of the first and last outside visit up to each user's sign-up, ranked per user.
WITH e AS (SELECT user_id, event_time, url,
                  CASE WHEN referrer LIKE '%careerweb%' THEN 'Careerweb'
                       WHEN referrer LIKE '%chrp.co%' THEN 'Chirp'
                       WHEN referrer LIKE '%searchly%' THEN 'Searchly'
                       WHEN referrer LIKE '%plnk%' THEN 'Careerweb'
                       WHEN referrer LIKE '%brightlane%' THEN 'On Site'
                       WHEN referrer LIKE '%orchidwave%' THEN 'On Site'
                       ELSE referrer END AS channel
           FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
     s AS (SELECT user_id, min(event_time) AS signup_time FROM e WHERE url = '/api/v1/signup' GROUP BY user_id),
     t AS (SELECT s.user_id, e.channel, row_number() OVER (PARTITION BY s.user_id ORDER BY e.event_time, e.channel) AS f,
                  row_number() OVER (PARTITION BY s.user_id ORDER BY e.event_time DESC, e.channel) AS l
           FROM s LEFT JOIN e ON e.user_id = s.user_id AND e.event_time <= s.signup_time AND e.channel NOT IN ('', 'On Site'))
SELECT channel, count(*) FILTER (WHERE f = 1) AS first_touch_signups, count(*) FILTER (WHERE l = 1) AS last_touch_signups
FROM t WHERE f = 1 OR l = 1 GROUP BY channel
