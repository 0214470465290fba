-- The games without an Elo rating, and why.
-- needs: game_results
SELECT
    schedule_date, schedule_season, schedule_week, team_home_id, team_away_id,
    CASE
        WHEN team_home_id IS NULL OR team_away_id IS NULL THEN 'unknown_team'
        WHEN EXISTS (FROM elo_games WHERE team1 = team_home_id AND team2 = team_away_id AND game_date = schedule_date)
            THEN 'null_rating'
        WHEN EXISTS (FROM elo_games WHERE team2 = team_home_id AND team1 = team_away_id AND game_date = schedule_date)
            THEN 'swapped'
        WHEN EXISTS (FROM elo_games WHERE team1 = team_home_id AND team2 = team_away_id AND abs(game_date - schedule_date) = 1)
            THEN 'date_off'
        ELSE 'absent'
    END AS reason
FROM game_results
WHERE elo_home_pre IS NULL
