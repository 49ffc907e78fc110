-- Daily hits per channel and url with row-based weekly windows and shares of month and total.
WITH dv AS (SELECT DISTINCT * FROM devices),
     e AS (SELECT CASE WHEN referrer LIKE '%careerweb%' THEN 'Careerweb'
                       WHEN referrer LIKE '%chrp.co%' THEN 'Chirp'
                       WHEN referrer LIKE '%searchly%' THEN 'Searchly'
                       WHEN referrer LIKE '%plnk%' THEN 'Careerweb'
                       WHEN referrer LIKE '%brightlane%' THEN 'On Site'
                       WHEN referrer LIKE '%orchidwave%' THEN 'On Site'
                       ELSE referrer END AS referrer,
                  url, CAST(timezone('UTC', event_time) AS DATE) AS event_date
           FROM web_events w JOIN dv ON w.device_id = dv.device_id WHERE w.event_time IS NOT NULL),
     d AS (SELECT referrer, url, event_date, count(*) AS count FROM e GROUP BY 1, 2, 3),
     r AS (SELECT *,
                  sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS weekly_rolling_count,
                  sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING) AS previous_weekly_rolling_count,
                  count / sum(count) OVER (PARTITION BY referrer, url, date_trunc('month', event_date)) AS pct_of_month,
                  count / sum(count) OVER (PARTITION BY referrer, url) AS pct_of_total,
                  sum(count) OVER (PARTITION BY referrer, url) AS total
           FROM d)
SELECT referrer, url, event_date, count, CAST(weekly_rolling_count AS BIGINT) AS weekly_rolling_count,
       CAST(previous_weekly_rolling_count AS BIGINT) AS previous_weekly_rolling_count, pct_of_month, pct_of_total
FROM r WHERE total > 500 AND referrer IS NOT NULL
