-- Four equal cells per user from the MD5 of 'button_color_v3:<user_id>', and the page settings of each.
WITH b AS (SELECT user_id, CAST(('0x' || substr(md5('button_color_v3:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT)
                           / 4294967296.0 AS bucket
           FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL)),
     c AS (SELECT user_id, CASE WHEN bucket < 0.25 THEN 'blue' WHEN bucket < 0.5 THEN 'green'
                                WHEN bucket < 0.75 THEN 'red' ELSE 'orange' END AS cell FROM b)
SELECT user_id, cell, cell AS button_color, CASE WHEN cell IN ('red', 'orange') THEN 'even' ELSE 'odd' END AS task_ids
FROM c
