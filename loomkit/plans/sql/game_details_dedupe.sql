-- Box scores with repeated rows (identical per key) removed.
SELECT DISTINCT * FROM game_details
