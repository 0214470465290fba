-- Every played or coming team-week, with the list of its EPA so far, newest first.
-- needs: team_week_epa, epa_forecast_rows
SELECT *, list_reverse(list(epa) OVER (PARTITION BY series, team ORDER BY season, week)) AS history
FROM (
    SELECT series, team, season, week, false AS is_forecast, epa FROM team_week_epa
    UNION ALL SELECT series, team, season, week, true, NULL FROM epa_forecast_rows
)
