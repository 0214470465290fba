-- The five teams in the best form in each league and week.
-- needs: play_form_features
SELECT
    league_id, season, week,
    row_number() OVER (PARTITION BY league_id, season, week ORDER BY round(net_form, 9) DESC, team)::INT AS place,
    team, net_form
FROM (
    SELECT
        *,
        ewma_dynamic_window_rushing_offense + ewma_dynamic_window_passing_offense
            - ewma_dynamic_window_rushing_defense - ewma_dynamic_window_passing_defense AS net_form
    FROM play_form_features
)
JOIN teams ON team_id = team
WHERE league_id IS NOT NULL AND net_form IS NOT NULL
QUALIFY place <= 5
