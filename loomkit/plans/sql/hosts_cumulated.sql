-- Each host's distinct UTC days with traffic up to 2023-03-31.
SELECT host, list(DISTINCT d ORDER BY d) AS host_activity_datelist, DATE '2023-03-31' AS date
FROM (SELECT host, CAST(timezone('UTC', event_time) AS DATE) AS d FROM web_events
      WHERE host IS NOT NULL AND event_time IS NOT NULL)
WHERE d <= DATE '2023-03-31'
GROUP BY host
