-- Medal awards with rows equal in every column kept once.
SELECT DISTINCT * FROM medals_matches_players
