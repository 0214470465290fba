-- The coming week for every team of each series' latest season.
-- needs: team_week_epa
SELECT series, team, season, max(max(week)) OVER (PARTITION BY series) + 1 AS week, max(week) AS last_played_week
FROM (FROM team_week_epa QUALIFY season = max(season) OVER (PARTITION BY series))
GROUP BY series, team, season
