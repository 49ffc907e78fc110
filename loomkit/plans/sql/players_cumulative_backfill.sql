-- Every yearly player snapshot, written as a naive join of player-seasons with the seasons seen so far.
WITH d AS (SELECT DISTINCT * FROM player_seasons),
     b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name, season
                 ORDER BY pts DESC NULLS LAST, gp DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST) AS rn FROM d)
           WHERE rn = 1),
     f AS (SELECT player_name, min(season) AS first_season FROM b GROUP BY player_name),
     s AS (SELECT player_name, unnest(generate_series(first_season, (SELECT max(season) FROM player_seasons))) AS current_season FROM f),
     h AS (SELECT s.player_name, s.current_season,
                  list(struct_pack(season := b.season, gp := b.gp, pts := b.pts, reb := b.reb, ast := b.ast) ORDER BY b.season) AS seasons
           FROM s JOIN b ON s.player_name = b.player_name AND b.season <= s.current_season
           GROUP BY s.player_name, s.current_season),
     st AS (SELECT player_name, max(height) AS height, max(college) AS college, max(country) AS country,
                   max(draft_year) AS draft_year, max(draft_round) AS draft_round, max(draft_number) AS draft_number
            FROM player_seasons GROUP BY player_name)
SELECT h.player_name, CAST(h.current_season AS INTEGER) AS current_season,
       st.height, st.college, st.country, st.draft_year, st.draft_round, st.draft_number,
       h.seasons,
       CASE WHEN h.seasons[-1].pts > 20 THEN 'star' WHEN h.seasons[-1].pts > 15 THEN 'good'
            WHEN h.seasons[-1].pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       CAST(h.current_season - h.seasons[-1].season AS INTEGER) AS years_since_last_active,
       h.seasons[-1].season = h.current_season AS is_active
FROM h JOIN st ON h.player_name = st.player_name
