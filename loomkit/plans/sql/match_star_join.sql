-- Each deduplicated award with its player's kills and its match's map and playlist.
WITH a AS (SELECT DISTINCT * FROM medals_matches_players),
     d AS (SELECT DISTINCT match_id, player_gamertag, player_total_kills FROM match_details)
SELECT a.match_id, a.player_gamertag, a.medal_id, a.count AS medal_count, d.player_total_kills, m.mapid, m.playlist_id
FROM a JOIN d ON a.match_id = d.match_id AND a.player_gamertag = d.player_gamertag
       JOIN matches m ON a.match_id = m.match_id
