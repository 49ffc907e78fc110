-- The five players with the highest average kills (repeated detail rows are identical).
WITH d AS (SELECT DISTINCT * FROM match_details)
SELECT CAST(row_number() OVER (ORDER BY avg_kills DESC, player_gamertag) AS INTEGER) AS rank, player_gamertag, avg_kills
FROM (SELECT player_gamertag, avg(CAST(player_total_kills AS DOUBLE)) AS avg_kills FROM d
      WHERE player_total_kills IS NOT NULL GROUP BY player_gamertag)
ORDER BY rank LIMIT 5
