-- Longest run of consecutive games with more than 10 points per player.
WITH d AS (SELECT DISTINCT * FROM game_details WHERE player_id IS NOT NULL),
     g AS (SELECT DISTINCT game_id, game_date_est FROM games),
     j AS (SELECT d.player_id, g.game_date_est, d.game_id, coalesce(d.pts > 10, false) AS ok
           FROM d JOIN g ON d.game_id = g.game_id),
     r AS (SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY player_id ORDER BY game_date_est, game_id
                                                            ROWS UNBOUNDED PRECEDING) AS run FROM j),
     l AS (SELECT player_id, run, sum(CASE WHEN ok THEN 1 ELSE 0 END) AS len FROM r GROUP BY player_id, run)
SELECT player_id, CAST(max(len) AS BIGINT) AS longest_streak FROM l GROUP BY player_id
