-- Each team's weekly score and forecast.
-- needs: score_forecast
SELECT team_id, season, week, score, forecast FROM score_forecast
