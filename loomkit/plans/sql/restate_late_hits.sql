-- Hits per day and host as known at the end of each day on which messages for them arrived.
WITH m AS (SELECT DISTINCT topic, msg_partition, msg_offset, msg_timestamp, value FROM hit_stream),
     o AS MATERIALIZED (SELECT msg_timestamp, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS value FROM m),
     h AS MATERIALIZED (SELECT msg_timestamp, json_extract_string(value, '$.host') AS host, json_extract_string(value, '$.event_time') AS event_time
           FROM o WHERE value IS NOT NULL),
     t AS (SELECT CAST(msg_timestamp AT TIME ZONE 'UTC' AS DATE) AS valid_from, host,
                  CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                       THEN CAST(try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS DATE) END AS event_date
           FROM h),
     c AS (SELECT event_date, host, valid_from, count(*) AS n FROM t WHERE event_date IS NOT NULL GROUP BY ALL)
SELECT event_date, host, valid_from, lead(valid_from) OVER w - 1 AS valid_to, CAST(sum(n) OVER w AS BIGINT) AS num_hits
FROM c WINDOW w AS (PARTITION BY event_date, host ORDER BY valid_from)
