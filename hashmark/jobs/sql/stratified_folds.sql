-- The win model's training games in ten unshuffled folds with equal shares of home wins.
-- needs: model_inputs
WITH games AS (
    SELECT
        schedule_date, schedule_season, schedule_week, team_home_id, team_away_id, label::INT AS home_team_win,
        row_number() OVER (ORDER BY schedule_date, team_home_id, team_away_id, schedule_season, schedule_week) AS game_no
    FROM model_inputs
    WHERE model = 'win' AND role = 'train'
),
dealt AS (
    SELECT *, (row_number() OVER (ORDER BY class_start, game_no) - 1) % 10 AS turn
    FROM (SELECT *, min(game_no) OVER (PARTITION BY home_team_win) AS class_start FROM games)
),
seats AS (
    SELECT home_team_win, turn::INT AS fold, row_number() OVER (PARTITION BY home_team_win ORDER BY turn) AS seat FROM dealt
)
SELECT * EXCLUDE (game_no, seat)
FROM (SELECT *, row_number() OVER (PARTITION BY home_team_win ORDER BY game_no) AS seat FROM games)
JOIN seats USING (home_team_win, seat)
