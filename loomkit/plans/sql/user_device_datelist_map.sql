-- Per user a map from browser type ('unknown' for NULL) to its active UTC days up to 2023-03-31.
WITH dv AS (SELECT DISTINCT * FROM devices),
     b AS (SELECT e.user_id, coalesce(dv.browser_type, 'unknown') AS browser_type,
                  list(DISTINCT CAST(timezone('UTC', e.event_time) AS DATE) ORDER BY CAST(timezone('UTC', e.event_time) AS DATE)) AS dates
           FROM web_events e JOIN dv ON e.device_id = dv.device_id
           WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL AND CAST(timezone('UTC', e.event_time) AS DATE) <= DATE '2023-03-31'
           GROUP BY 1, 2)
SELECT user_id, map_from_entries(list(struct_pack(k := browser_type, v := dates))) AS datelist_by_browser, DATE '2023-03-31' AS date
FROM b GROUP BY user_id
