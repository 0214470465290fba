-- The played team-weeks that lack some EPA series.
-- needs: team_week_scores, team_week_epa
SELECT team_id, season, week, count(*)::INT AS missing_count, string_agg(series, ',' ORDER BY series) AS missing_series
FROM (
    SELECT *, unnest(['rushing_offense', 'passing_offense', 'rushing_defense', 'passing_defense']) AS series
    FROM team_week_scores
    WHERE score IS NOT NULL AND season BETWEEN 2000 AND 2022
)
ANTI JOIN (SELECT *, if(team = 'LA', 'LAR', team) AS team_id FROM team_week_epa) USING (series, team_id, season, week)
GROUP BY ALL
