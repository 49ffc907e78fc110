-- Missing season statistics filled with the exact median of the deduplicated rows.
WITH d AS (SELECT DISTINCT * FROM player_seasons),
     m AS (SELECT median(CAST(gp AS DOUBLE)) FILTER (WHERE gp IS NOT NULL AND NOT isnan(gp)) AS gp,
       median(CAST(pts AS DOUBLE)) FILTER (WHERE pts IS NOT NULL AND NOT isnan(pts)) AS pts,
       median(CAST(reb AS DOUBLE)) FILTER (WHERE reb IS NOT NULL AND NOT isnan(reb)) AS reb,
       median(CAST(ast AS DOUBLE)) FILTER (WHERE ast IS NOT NULL AND NOT isnan(ast)) AS ast,
       median(CAST(netrtg AS DOUBLE)) FILTER (WHERE netrtg IS NOT NULL AND NOT isnan(netrtg)) AS netrtg,
       median(CAST(oreb_pct AS DOUBLE)) FILTER (WHERE oreb_pct IS NOT NULL AND NOT isnan(oreb_pct)) AS oreb_pct,
       median(CAST(dreb_pct AS DOUBLE)) FILTER (WHERE dreb_pct IS NOT NULL AND NOT isnan(dreb_pct)) AS dreb_pct,
       median(CAST(usg_pct AS DOUBLE)) FILTER (WHERE usg_pct IS NOT NULL AND NOT isnan(usg_pct)) AS usg_pct,
       median(CAST(ts_pct AS DOUBLE)) FILTER (WHERE ts_pct IS NOT NULL AND NOT isnan(ts_pct)) AS ts_pct,
       median(CAST(ast_pct AS DOUBLE)) FILTER (WHERE ast_pct IS NOT NULL AND NOT isnan(ast_pct)) AS ast_pct
           FROM d)
SELECT d.player_name, d.age, d.height, d.weight, d.college, d.country, d.draft_year, d.draft_round, d.draft_number,
       CASE WHEN d.gp IS NULL OR isnan(d.gp) THEN CAST(m.gp AS FLOAT) ELSE d.gp END AS gp,
       CASE WHEN d.pts IS NULL OR isnan(d.pts) THEN CAST(m.pts AS FLOAT) ELSE d.pts END AS pts,
       CASE WHEN d.reb IS NULL OR isnan(d.reb) THEN CAST(m.reb AS FLOAT) ELSE d.reb END AS reb,
       CASE WHEN d.ast IS NULL OR isnan(d.ast) THEN CAST(m.ast AS FLOAT) ELSE d.ast END AS ast,
       CASE WHEN d.netrtg IS NULL OR isnan(d.netrtg) THEN CAST(m.netrtg AS FLOAT) ELSE d.netrtg END AS netrtg,
       CASE WHEN d.oreb_pct IS NULL OR isnan(d.oreb_pct) THEN CAST(m.oreb_pct AS FLOAT) ELSE d.oreb_pct END AS oreb_pct,
       CASE WHEN d.dreb_pct IS NULL OR isnan(d.dreb_pct) THEN CAST(m.dreb_pct AS FLOAT) ELSE d.dreb_pct END AS dreb_pct,
       CASE WHEN d.usg_pct IS NULL OR isnan(d.usg_pct) THEN CAST(m.usg_pct AS FLOAT) ELSE d.usg_pct END AS usg_pct,
       CASE WHEN d.ts_pct IS NULL OR isnan(d.ts_pct) THEN CAST(m.ts_pct AS FLOAT) ELSE d.ts_pct END AS ts_pct,
       CASE WHEN d.ast_pct IS NULL OR isnan(d.ast_pct) THEN CAST(m.ast_pct AS FLOAT) ELSE d.ast_pct END AS ast_pct,
       d.season
FROM d CROSS JOIN m
