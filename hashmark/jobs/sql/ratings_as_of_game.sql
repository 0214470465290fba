-- Each side's newest complete ratings up to the week of its game.
-- needs: schedule_games, finite_ratings
WITH sides AS (
    SELECT *, unnest(['home', 'away']) AS side, unnest([team_home_id, team_away_id]) AS team_id FROM schedule_games
)
SELECT
    sides.*, season AS rating_season, week AS rating_week,
    weighted_dvoa, off_weighted_dvoa, def_weighted_dvoa, st_weighted_dvoa
FROM sides
LEFT JOIN (FROM finite_ratings WHERE weighted_dvoa + off_weighted_dvoa + def_weighted_dvoa + st_weighted_dvoa IS NOT NULL)
    ON team = team_id AND [season, week] <= [schedule_season, schedule_week]
WHERE team_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY schedule_date, schedule_season, schedule_week, team_home_id, team_away_id, side ORDER BY season DESC, week DESC
) = 1
