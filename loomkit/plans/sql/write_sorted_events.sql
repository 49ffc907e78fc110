-- Every hit-log row with its UTC event day.
SELECT url, referrer, user_id, device_id, host, event_time, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM web_events
