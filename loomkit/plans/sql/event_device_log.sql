-- Every hit, with the attributes of its device where there is one.
SELECT e.user_id, e.device_id, e.url, e.referrer, e.host, e.event_time, d.browser_type AS browser_family,
       d.os_type AS os_family, d.device_type AS device_family, CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM web_events e LEFT JOIN (SELECT DISTINCT * FROM devices) d ON e.device_id = d.device_id
