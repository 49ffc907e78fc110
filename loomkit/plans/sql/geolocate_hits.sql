-- Every decoded hit with its IP-range location (naive range join).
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
     g AS (SELECT t.*, CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})') THEN string_split(ip, '.') END AS p FROM t WHERE is_object),
     n AS (SELECT g.*, CASE WHEN p IS NOT NULL AND CAST(p[1] AS BIGINT) <= 255 AND CAST(p[2] AS BIGINT) <= 255 AND CAST(p[3] AS BIGINT) <= 255 AND CAST(p[4] AS BIGINT) <= 255
                           THEN CAST(p[1] AS BIGINT) * 16777216 + CAST(p[2] AS BIGINT) * 65536 + CAST(p[3] AS BIGINT) * 256 + CAST(p[4] AS BIGINT) END AS ipn FROM g)
SELECT n.msg_partition, n.msg_offset, n.ip, n.event_timestamp, n.referrer, n.host, n.url,
       CASE WHEN r.ip_from IS NULL THEN '{}'
            ELSE json_object('country', coalesce(r.country_code, ''), 'state', coalesce(r.region_name, ''), 'city', coalesce(r.city_name, ''))::VARCHAR END AS geodata
FROM n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.ip_from AND r.ip_to
