-- The game feature table.
-- needs: game_results, game_covers, game_team_ratings, score_forecast
SELECT
    schedule_date, schedule_season, schedule_week, season_week, team_home_id, team_away_id,
    covers.score_home, covers.score_away, covers.total, home_team_win,
    elo_home_pre, elo_away_pre, elo_home_pre - elo_away_pre AS matchup_h_a_delta_elo_pre,
    home_qb_value_pre, away_qb_value_pre, home_qb_value_pre - away_qb_value_pre AS matchup_h_a_delta_qb_value_pre,
    home_qb_adj, away_qb_adj, home_qb_adj - away_qb_adj AS matchup_h_a_delta_qb_adj,
    home.forecast AS score_home_ewma, away.forecast AS score_away_ewma,
    home_wins, away_wins, home_wins - away_wins AS matchup_h_a_delta_wins,
    home_losses, away_losses, home_losses - away_losses AS matchup_h_a_delta_losses,
    home_weighted_dvoa AS h_tot_wght_dvoa, away_weighted_dvoa AS a_tot_wght_dvoa,
    h_tot_wght_dvoa - a_tot_wght_dvoa AS matchup_h_a_delta_tot_wght_dvoa,
    home_off_weighted_dvoa AS h_off_wght_dvoa, away_off_weighted_dvoa AS a_off_wght_dvoa,
    h_off_wght_dvoa - a_off_wght_dvoa AS matchup_h_a_delta_off_wght_dvoa,
    home_def_weighted_dvoa AS h_def_wght_dvoa, away_def_weighted_dvoa AS a_def_wght_dvoa,
    h_def_wght_dvoa - a_def_wght_dvoa AS matchup_h_a_delta_def_wght_dvoa,
    home_st_weighted_dvoa AS h_st_wght_dvoa, away_st_weighted_dvoa AS a_st_wght_dvoa,
    h_st_wght_dvoa - a_st_wght_dvoa AS matchup_h_a_delta_st_wght_dvoa,
    over_under_line, under_cover, home_team_spread, home_cover
FROM game_results
JOIN game_covers AS covers USING (schedule_date, schedule_season, schedule_week, team_home_id, team_away_id)
JOIN game_team_ratings USING (schedule_date, schedule_season, schedule_week, team_home_id, team_away_id)
JOIN score_forecast AS home ON home.team_id = team_home_id AND home.season = schedule_season AND home.week = schedule_week
JOIN score_forecast AS away ON away.team_id = team_away_id AND away.season = schedule_season AND away.week = schedule_week
WHERE home_weighted_dvoa + elo_home_pre + home.forecast + away.forecast IS NOT NULL
