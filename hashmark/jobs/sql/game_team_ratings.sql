-- Both teams' record, ratings and ranks in the week of each game.
-- needs: schedule_games, finite_ratings
SELECT * EXCLUDE (home_season, home_week, home_team, away_season, away_week, away_team)
FROM schedule_games
LEFT JOIN (SELECT COLUMNS('(.*)') AS 'home_\1' FROM finite_ratings)
    ON home_team = team_home_id AND home_season = schedule_season AND home_week = schedule_week
LEFT JOIN (SELECT COLUMNS('(.*)') AS 'away_\1' FROM finite_ratings)
    ON away_team = team_away_id AND away_season = schedule_season AND away_week = schedule_week
