-- The exact figures that the profile of the play feed estimates.
SELECT
    season,
    count(*) AS row_count,
    count(*) FILTER (isfinite(epa) IS NOT TRUE) AS rows_without_epa,
    count(*) FILTER (posteam IS NULL OR defteam IS NULL) AS rows_without_team,
    count(DISTINCT play_id) AS distinct_plays,
    count(DISTINCT game_id) AS distinct_games,
    count(DISTINCT posteam) AS distinct_teams
FROM plays
GROUP BY season
