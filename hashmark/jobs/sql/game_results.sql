-- Each game with its scores, outcome and pre-game strength.
-- needs: schedule_games
SELECT
    games.*,
    score1 AS score_home,
    score2 AS score_away,
    score1 + score2 AS total,
    (score1 > score2)::INT AS home_team_win,
    [team_away_id, 'tie', team_home_id][sign(score1 - score2) + 2] AS winning_team_id,
    abs(score1 - score2) AS winning_team_margin,
    neutral,
    playoff,
    if(isfinite(elo1_pre), elo1_pre, NULL) AS elo_home_pre,
    if(isfinite(elo2_pre), elo2_pre, NULL) AS elo_away_pre,
    if(isfinite(qb1_value_pre), qb1_value_pre, NULL) AS home_qb_value_pre,
    if(isfinite(qb2_value_pre), qb2_value_pre, NULL) AS away_qb_value_pre,
    if(isfinite(qb1_adj), qb1_adj, NULL) AS home_qb_adj,
    if(isfinite(qb2_adj), qb2_adj, NULL) AS away_qb_adj
FROM schedule_games AS games
LEFT JOIN (SELECT DISTINCT * FROM elo_games)
    ON game_date = schedule_date AND team1 = team_home_id AND team2 = team_away_id
