-- The play table after merging the delivered files.
-- needs: play_files_load
WITH stored AS (SELECT DISTINCT * EXCLUDE (play_text) FROM plays WHERE season BETWEEN 2000 AND 2022),
delivered AS (
    FROM play_files_load QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT
    play_id,
    coalesce(delivered.season, stored.season) AS season,
    coalesce(delivered.week, stored.week) AS week,
    coalesce(delivered.posteam, stored.posteam) AS posteam,
    coalesce(delivered.defteam, stored.defteam) AS defteam,
    coalesce(delivered.rush_attempt, stored.rush_attempt) AS rush_attempt,
    coalesce(delivered.pass_attempt, stored.pass_attempt) AS pass_attempt,
    coalesce(delivered.epa, if(isfinite(stored.epa), stored.epa, NULL)) AS epa,
    CASE WHEN stored.season IS NULL THEN 'added' WHEN delivered.season IS NULL THEN 'kept' ELSE 'revised' END AS origin
FROM stored
FULL JOIN delivered USING (play_id)
