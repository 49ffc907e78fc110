-- The five most played maps in distinct matches.
SELECT CAST(row_number() OVER (ORDER BY total_matches DESC, mapid) AS INTEGER) AS rank, mapid, total_matches
FROM (SELECT mapid, count(DISTINCT match_id) AS total_matches FROM matches
      WHERE mapid IS NOT NULL GROUP BY mapid)
ORDER BY rank LIMIT 5
