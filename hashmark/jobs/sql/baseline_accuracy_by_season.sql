-- What home advantage, Elo and the bookmaker achieve in each season.
-- needs: game_results, game_lines
SELECT
    schedule_season AS season,
    count(*) AS games,
    avg(home_team_win) AS home_win_rate,
    avg(((elo_home_pre > elo_away_pre) = (home_team_win = 1))::INT) AS elo_accuracy,
    avg(((home_team_spread < 0) = (home_team_win = 1))::INT) AS favorite_accuracy,
    avg(abs(score_home + home_team_spread - score_away)) AS spread_mae,
    avg(abs(total - over_under_line)) AS total_mae
FROM game_results
JOIN game_lines USING (schedule_date, team_home_id, team_away_id)
WHERE total + elo_home_pre + elo_away_pre + home_team_spread + over_under_line IS NOT NULL
GROUP BY ALL
