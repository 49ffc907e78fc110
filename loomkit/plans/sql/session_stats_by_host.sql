-- Per host: sessions and mean, minimum and maximum events per session.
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
           FROM h),
     e AS (SELECT ip, host, event_timestamp AS ts FROM t WHERE is_object AND event_timestamp IS NOT NULL),
     l AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS s
           FROM e WINDOW w AS (PARTITION BY ip, host ORDER BY ts)),
     r AS (SELECT *, sum(s) OVER (PARTITION BY ip, host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM l),
     sessions AS (SELECT ip, host, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, count(*) AS event_count
                  FROM r GROUP BY ip, host, sid)
SELECT host, count(*) AS total_sessions, avg(CAST(event_count AS DOUBLE)) AS avg_events_per_session,
       min(event_count) AS min_events, max(event_count) AS max_events FROM sessions GROUP BY host
