-- Observed outcomes for each spread.
-- needs: game_covers
SELECT
    home_team_spread,
    count(*) AS games,
    avg((score_home > score_away)::INT) AS home_win_rate,
    avg(home_cover) AS home_cover_rate,
    avg((score_home + home_team_spread = score_away)::INT) AS push_rate,
    avg(score_home - score_away) AS mean_home_margin
FROM game_covers
WHERE home_cover IS NOT NULL
GROUP BY ALL
