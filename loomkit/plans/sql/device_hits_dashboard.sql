-- Hits by OS, device type and browser together and each alone, with level labels.
WITH dv AS (SELECT DISTINCT * FROM devices),
     j AS (SELECT coalesce(dv.os_type, 'unknown') AS os_type, coalesce(dv.device_type, 'unknown') AS device_type,
                  coalesce(dv.browser_type, 'unknown') AS browser_type
           FROM web_events e JOIN dv ON e.device_id = dv.device_id)
SELECT CASE WHEN grouping(os_type) = 0 AND grouping(device_type) = 0 AND grouping(browser_type) = 0 THEN 'os_type__device_type__browser'
            WHEN grouping(browser_type) = 0 THEN 'browser_type'
            WHEN grouping(device_type) = 0 THEN 'device_type' ELSE 'os_type' END AS aggregation_level,
       coalesce(os_type, '(overall)') AS os_type, coalesce(device_type, '(overall)') AS device_type,
       coalesce(browser_type, '(overall)') AS browser_type, count(*) AS number_of_hits
FROM j GROUP BY GROUPING SETS ((os_type, device_type, browser_type), (browser_type), (device_type), (os_type))
