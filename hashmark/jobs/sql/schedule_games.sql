-- Each scheduled game once, with a numeric week and team ids.
-- needs: numbered_schedule
SELECT DISTINCT
    schedule_date,
    schedule_season,
    week_number AS schedule_week,
    (SELECT team_id FROM team_names WHERE team_name = team_home) AS team_home_id,
    (SELECT team_id FROM team_names WHERE team_name = team_away) AS team_away_id
FROM numbered_schedule
WHERE schedule_season >= 2000 AND week_number IS NOT NULL
