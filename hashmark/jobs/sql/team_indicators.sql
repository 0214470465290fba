-- The two team indicators that each game switches on.
-- needs: game_features
SELECT
    schedule_date, schedule_season, schedule_week, team_home_id, team_away_id,
    if(home_rank > 1, 'home_' || team_home_id, NULL) AS home_indicator,
    nullif(home_rank - 2, -1)::INT AS home_position,
    if(away_rank > 1, 'away_' || team_away_id, NULL) AS away_indicator,
    nullif(away_rank - 2, -1)::INT AS away_position
FROM (
    SELECT *, dense_rank() OVER (ORDER BY team_home_id) AS home_rank, dense_rank() OVER (ORDER BY team_away_id) AS away_rank
    FROM game_features
)
