-- Maps by the number of Killing Spree medals earned on them.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, p.name) AS INTEGER) AS rank, p.name AS map_name, count(*) AS awards
FROM (SELECT DISTINCT * FROM medals_matches_players) a
JOIN medals k ON a.medal_id = k.medal_id AND k.classification = 'KillingSpree'
JOIN matches m ON a.match_id = m.match_id JOIN maps p ON m.mapid = p.mapid
WHERE p.name IS NOT NULL GROUP BY p.name
