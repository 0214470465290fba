-- How each game's two lines settled.
-- needs: game_results, game_lines
SELECT
    schedule_date, schedule_season, schedule_week, team_home_id, team_away_id,
    season_week, score_home, score_away, total, home_team_spread, over_under_line,
    (total < over_under_line)::INT AS under_cover,
    (score_home + home_team_spread > score_away)::INT AS home_cover
FROM game_results
LEFT JOIN game_lines USING (schedule_date, team_home_id, team_away_id)
