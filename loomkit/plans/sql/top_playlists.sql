-- The five most played playlists in distinct matches.
SELECT CAST(row_number() OVER (ORDER BY total_matches DESC, playlist_id) AS INTEGER) AS rank, playlist_id, total_matches
FROM (SELECT playlist_id, count(DISTINCT match_id) AS total_matches FROM matches
      WHERE playlist_id IS NOT NULL GROUP BY playlist_id)
ORDER BY rank LIMIT 5
