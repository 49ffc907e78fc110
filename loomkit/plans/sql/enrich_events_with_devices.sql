-- Identified hits with device attributes, the default referrer and the upper-cased browser.
WITH dv AS (SELECT DISTINCT * FROM devices)
SELECT e.user_id, e.device_id, upper(dv.browser_type) AS browser_type, dv.os_type, dv.device_type,
       coalesce(e.referrer, 'unknow') AS referrer, e.host, e.url, e.event_time
FROM web_events e JOIN dv ON e.device_id = dv.device_id
WHERE e.user_id IS NOT NULL
