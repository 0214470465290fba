-- The four forms side by side, per team id and week.
-- needs: epa_dynamic_form
SELECT if(code = 'LA', 'LAR', code) AS team, * EXCLUDE (code)
FROM (
    SELECT
        team AS code, season, week,
        max(form) FILTER (series = 'rushing_offense') AS ewma_dynamic_window_rushing_offense,
        max(form) FILTER (series = 'passing_offense') AS ewma_dynamic_window_passing_offense,
        max(form) FILTER (series = 'rushing_defense') AS ewma_dynamic_window_rushing_defense,
        max(form) FILTER (series = 'passing_defense') AS ewma_dynamic_window_passing_defense
    FROM epa_dynamic_form
    GROUP BY ALL
    HAVING count(*) = 4
)
QUALIFY row_number() OVER (PARTITION BY team, season, week ORDER BY code = 'LA') = 1
