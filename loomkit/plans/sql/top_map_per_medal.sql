-- For each medal, the map where it was awarded most often (ties by map id).
WITH a AS (SELECT DISTINCT * FROM medals_matches_players),
     c AS (SELECT a.medal_id, m.mapid, count(*) AS awards
           FROM a JOIN matches m ON a.match_id = m.match_id
           WHERE m.mapid IS NOT NULL GROUP BY 1, 2)
SELECT medal_id, mapid, awards FROM (
  SELECT *, row_number() OVER (PARTITION BY medal_id ORDER BY awards DESC, mapid) AS rn FROM c) WHERE rn = 1
