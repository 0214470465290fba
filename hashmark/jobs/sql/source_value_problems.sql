-- The names, labels, records and favourites that cannot be interpreted.
-- needs: numbered_schedule, team_records
WITH mentions AS (
    SELECT 'game_schedule' AS source_table, unnest([team_home, team_away]) AS team_name FROM game_schedule
    UNION ALL SELECT 'game_odds', unnest([team_home, team_away]) FROM game_odds
    UNION ALL SELECT 'line_updates', unnest([team_home, team_away]) FROM line_updates
),
findings (source_table, problem, bad_value) AS (
    SELECT source_table, 'unknown_team', team_name FROM mentions ANTI JOIN team_names USING (team_name)
    UNION ALL
    SELECT 'game_schedule', 'bad_week', schedule_week FROM numbered_schedule WHERE week_number IS NULL
    UNION ALL
    SELECT 'team_ratings', 'bad_record', w_l FROM team_ratings JOIN team_records USING (season, week, team) WHERE malformed
    UNION ALL
    SELECT 'game_odds', 'unknown_favorite', team_favorite_id
    FROM game_odds
    WHERE trim(team_favorite_id, ' ') <> 'PICK' AND NOT EXISTS (
        FROM team_names WHERE team_id = trim(team_favorite_id, ' ') AND team_name IN (team_home, team_away)
    )
)
SELECT *, count(*) AS occurrences FROM findings GROUP BY ALL
