-- How far each scheduled game gets on its way to the models.
-- needs: game_results, game_team_ratings, game_features, model_inputs
WITH modelled AS (
    SELECT schedule_date, schedule_season, schedule_week, team_home_id, team_away_id, bool_and(complete) AS complete
    FROM model_inputs
    GROUP BY ALL
)
SELECT
    schedule_date, schedule_season, schedule_week, team_home_id, team_away_id,
    CASE
        WHEN game_results.elo_home_pre IS NULL THEN 'no_elo'
        WHEN home_weighted_dvoa IS NULL THEN 'no_home_rating'
        WHEN score_home_ewma IS NULL THEN 'no_score_forecast'
        WHEN complete IS NULL THEN 'no_home_play_form'
        ELSE if(complete, 'complete', 'incomplete')
    END AS status
FROM game_results
LEFT JOIN game_team_ratings USING (schedule_date, schedule_season, schedule_week, team_home_id, team_away_id)
LEFT JOIN game_features USING (schedule_date, schedule_season, schedule_week, team_home_id, team_away_id)
LEFT JOIN modelled USING (schedule_date, schedule_season, schedule_week, team_home_id, team_away_id)
