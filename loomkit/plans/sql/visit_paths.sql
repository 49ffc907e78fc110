-- Steps from page to page within sessions, NULL standing for the outside.
WITH v AS (SELECT user_id, host, event_time, split_part(url, '?', 1) AS page
           FROM (SELECT DISTINCT * FROM web_events)
           WHERE user_id IS NOT NULL AND url IS NOT NULL AND event_time IS NOT NULL),
     n AS (SELECT page, event_time,
                  lag(event_time) OVER w AS before, lead(event_time) OVER w AS after, lead(page) OVER w AS following
           FROM v WINDOW w AS (PARTITION BY user_id, host ORDER BY event_time, page)),
     s AS (SELECT page, CASE WHEN after - event_time <= INTERVAL 5 MINUTE THEN following END AS next_page FROM n
           UNION ALL
           SELECT NULL, page FROM n WHERE before IS NULL OR event_time - before > INTERVAL 5 MINUTE)
SELECT page, next_page, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM s GROUP BY page, next_page
