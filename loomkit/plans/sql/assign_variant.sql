-- Stable 50/50 cell per identified user from the MD5 of 'signup_button:<user_id>'.
SELECT user_id, 'signup_button' AS experiment,
       CAST(('0x' || substr(md5('signup_button:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS bucket,
       CASE WHEN CAST(('0x' || substr(md5('signup_button:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.5
            THEN 'control' ELSE 'treatment' END AS variant
FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL)
