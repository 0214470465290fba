-- Each team's form for the coming week.
-- needs: epa_forecast_rows, epa_dynamic_form
SELECT epa_forecast_rows.*, form FROM epa_forecast_rows JOIN epa_dynamic_form USING (series, team, season, week)
