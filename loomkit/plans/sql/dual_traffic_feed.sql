-- Hits per host, and per host and referrer, in five-minute UTC windows over every valid distinct message.
WITH m AS (SELECT DISTINCT topic, msg_partition, msg_offset, msg_timestamp, value FROM hit_stream),
     d AS (SELECT msg_partition, msg_offset, msg_timestamp, value,
                  coalesce(CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT', false) AS is_object
           FROM m),
     h AS MATERIALIZED (SELECT msg_partition, msg_offset, msg_timestamp, is_object,
                  CASE WHEN is_object THEN json_extract_string(value, '$.url') END AS url, CASE WHEN is_object THEN json_extract_string(value, '$.referrer') END AS referrer,
                  CASE WHEN is_object THEN json_extract_string(value, '$.user_agent') END AS user_agent, CASE WHEN is_object THEN json_extract_string(value, '$.host') END AS host,
                  CASE WHEN is_object THEN json_extract_string(value, '$.ip') END AS ip, CASE WHEN is_object THEN json_extract_string(value, '$.headers') END AS headers,
                  CASE WHEN is_object THEN json_extract_string(value, '$.event_time') END AS event_time
           FROM d),
     t AS (SELECT h.*, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                            THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_timestamp
           FROM h)
SELECT 'host' AS feed, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, host, NULL AS referrer, count(*) AS num_hits
FROM t WHERE is_object AND event_timestamp IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'host_referrer', time_bucket(INTERVAL 5 MINUTE, event_timestamp), host, referrer, count(*)
FROM t WHERE is_object AND event_timestamp IS NOT NULL GROUP BY ALL
