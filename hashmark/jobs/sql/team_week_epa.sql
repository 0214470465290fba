-- Plays and mean EPA per series, team and week.
SELECT series, team, season, week, count(*) AS plays, avg(epa) FILTER (isfinite(epa)) AS epa
FROM (
    SELECT 'rushing_offense' AS series, posteam AS team, season, week, epa FROM plays WHERE rush_attempt = 1
    UNION ALL SELECT 'rushing_defense', defteam, season, week, epa FROM plays WHERE rush_attempt = 1
    UNION ALL SELECT 'passing_offense', posteam, season, week, epa FROM plays WHERE pass_attempt = 1
    UNION ALL SELECT 'passing_defense', defteam, season, week, epa FROM plays WHERE pass_attempt = 1
)
WHERE team IS NOT NULL AND season BETWEEN 2000 AND 2022
GROUP BY series, team, season, week
