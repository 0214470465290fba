-- The game features with both sides' play form.
-- needs: game_features, play_form_features
SELECT
    * EXCLUDE (team_home, season_home, week_home, team_away, season_away, week_away),
    ewma_dynamic_window_rushing_offense_home - ewma_dynamic_window_rushing_offense_away AS matchup_h_a_delta_rush_off,
    ewma_dynamic_window_passing_offense_home - ewma_dynamic_window_passing_offense_away AS matchup_h_a_delta_pass_off,
    ewma_dynamic_window_rushing_defense_home - ewma_dynamic_window_rushing_defense_away AS matchup_h_a_delta_rush_def,
    ewma_dynamic_window_passing_defense_home - ewma_dynamic_window_passing_defense_away AS matchup_h_a_delta_pass_def
FROM game_features
LEFT JOIN (SELECT COLUMNS('(.*)') AS '\1_home' FROM play_form_features)
    ON team_home = team_home_id AND season_home = schedule_season AND week_home = schedule_week
LEFT JOIN (SELECT COLUMNS('(.*)') AS '\1_away' FROM play_form_features)
    ON team_away = team_away_id AND season_away = schedule_season AND week_away = schedule_week
WHERE ewma_dynamic_window_passing_defense_home IS NOT NULL
