-- Per url: visits followed later the same UTC day by another visit of the same user, and the share
-- followed by a visit to '/api/v1/user'; written as the naive correlated form.
WITH v AS (SELECT DISTINCT user_id, event_time, url, CAST(timezone('UTC', event_time) AS DATE) AS d
           FROM web_events WHERE user_id IS NOT NULL),
     c AS (SELECT v.url,
                  EXISTS (SELECT 1 FROM v w WHERE w.user_id = v.user_id AND w.d = v.d AND w.event_time > v.event_time) AS counted,
                  EXISTS (SELECT 1 FROM v w WHERE w.user_id = v.user_id AND w.d = v.d AND w.event_time > v.event_time
                                              AND w.url = '/api/v1/user') AS converted
           FROM v)
SELECT url, count(*) AS visits, count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM c WHERE counted GROUP BY url
HAVING count(*) FILTER (WHERE converted) / count(*) > 0 AND count(*) > 100
