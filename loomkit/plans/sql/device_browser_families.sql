-- Hits per browser name in lower case.
SELECT coalesce(lower(d.browser_type), 'unknown') AS browser_family, count(*) AS number_of_hits
FROM web_events e JOIN (SELECT DISTINCT * FROM devices) d ON e.device_id = d.device_id
GROUP BY 1
