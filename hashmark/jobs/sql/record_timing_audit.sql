-- Whether each weekly record was taken before or after that week's game.
-- needs: team_records, team_game_log
SELECT
    * EXCLUDE (afterwards),
    CASE [wins, losses] WHEN [wins_before, losses_before] THEN 'pregame' WHEN afterwards THEN 'postgame' ELSE 'mismatch' END
        AS verdict
FROM (
    SELECT
        season, week, team, wins, losses,
        count(*) FILTER (result = 'W' AND schedule_week < week) AS wins_before,
        count(*) FILTER (result = 'L' AND schedule_week < week) AS losses_before,
        [count(*) FILTER (result = 'W'), count(*) FILTER (result = 'L')] AS afterwards
    FROM team_records
    LEFT JOIN team_game_log ON team_id = team AND schedule_season = season AND schedule_week <= week
    WHERE season >= 2000 AND wins IS NOT NULL
    GROUP BY ALL
)
