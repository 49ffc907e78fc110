-- Hits per raw referrer and its channel from ordered, case-sensitive LIKE rules.
SELECT referrer,
       CASE WHEN referrer LIKE '%careerweb%' THEN 'Careerweb'
            WHEN referrer LIKE '%chrp.co%' THEN 'Chirp'
            WHEN referrer LIKE '%searchly%' THEN 'Searchly'
            WHEN referrer LIKE '%plnk%' THEN 'Careerweb'
            WHEN referrer LIKE '%brightlane%' THEN 'On Site'
            WHEN referrer LIKE '%orchidwave%' THEN 'On Site'
            ELSE referrer END AS channel,
       count(*) AS hits
FROM web_events GROUP BY referrer
