-- Appearance edges and player-to-player edges of the basketball graph in one edge table.
WITH pp AS (SELECT DISTINCT game_id, team_id, player_id, pts FROM game_details
            WHERE player_id IS NOT NULL AND game_id IS NOT NULL)
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       MAP {
         'start_position': start_position,
         'pts': CAST(CAST(round(pts) AS BIGINT) AS VARCHAR),
         'team_id': CAST(team_id AS VARCHAR),
         'team_abbreviation': team_abbreviation
       } AS properties
FROM (SELECT DISTINCT * FROM game_details WHERE player_id IS NOT NULL AND game_id IS NOT NULL) d
UNION ALL
SELECT CAST(subject_player_id AS VARCHAR), 'player', CAST(object_player_id AS VARCHAR), 'player', edge_type,
       MAP {'num_games': CAST(num_games AS VARCHAR),
            'subject_points': CAST(CAST(round(subject_points) AS BIGINT) AS VARCHAR),
            'object_points': CAST(CAST(round(object_points) AS BIGINT) AS VARCHAR)}
FROM (SELECT a.player_id AS subject_player_id, b.player_id AS object_player_id,
             CASE WHEN a.team_id IS NOT NULL AND a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
             count(DISTINCT a.game_id) AS num_games,
             sum(coalesce(CAST(a.pts AS DOUBLE), 0)) AS subject_points,
             sum(coalesce(CAST(b.pts AS DOUBLE), 0)) AS object_points
      FROM pp a JOIN pp b ON a.game_id = b.game_id AND a.player_id > b.player_id
      GROUP BY 1, 2, 3)
