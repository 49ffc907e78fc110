-- The season table, whose column names are already normal, unchanged.
SELECT * FROM player_seasons
