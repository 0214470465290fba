-- Each game from the side of each known team.
-- needs: game_results
SELECT
    schedule_date, schedule_season, schedule_week, team_home_id, team_away_id, side,
    if(side = 'home', team_home_id, team_away_id) AS team_id,
    if(side = 'home', team_away_id, team_home_id) AS opponent_id,
    if(side = 'home', score_home, score_away) AS points_for,
    if(side = 'home', score_away, score_home) AS points_against,
    ['L', 'T', 'W'][sign(points_for - points_against) + 2] AS result
FROM (SELECT *, unnest(['home', 'away']) AS side FROM game_results)
WHERE team_id IS NOT NULL
