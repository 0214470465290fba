-- Each play once.
SELECT DISTINCT
    play_id, game_id, game_date, season, week, posteam, defteam, rush_attempt, pass_attempt,
    if(isfinite(epa), epa, NULL) AS epa, loaded_at
FROM plays
WHERE season BETWEEN 2000 AND 2022
