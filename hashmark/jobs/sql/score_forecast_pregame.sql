-- Leak-free score forecasts of both sides, and where the standard ones leak.
-- needs: schedule_games, score_forecast
WITH pregame AS (
    SELECT
        team_id, season, week,
        lag(coalesce(smooth2, sma)) OVER history AS safe,
        forecast IS NOT NULL AND lag(smooth2) OVER history IS NULL AS leaks
    FROM score_forecast
    WINDOW history AS (PARTITION BY team_id ORDER BY season, week)
)
SELECT
    games.*,
    home.safe AS home_forecast,
    away.safe AS away_forecast,
    home.leaks IS TRUE AS home_leaks,
    away.leaks IS TRUE AS away_leaks
FROM schedule_games AS games
LEFT JOIN pregame AS home ON home.team_id = team_home_id AND home.season = schedule_season AND home.week = schedule_week
LEFT JOIN pregame AS away ON away.team_id = team_away_id AND away.season = schedule_season AND away.week = schedule_week
