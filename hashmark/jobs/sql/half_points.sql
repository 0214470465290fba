-- Each team's points per half of each game.
-- needs: offense_plays
SELECT
    game_id, team, min(game_date) AS game_date,
    coalesce(sum(points) FILTER (qtr IN (1, 2)), 0)::BIGINT AS first_half_points,
    coalesce(sum(points) FILTER (qtr >= 3), 0)::BIGINT AS second_half_points
FROM offense_plays
GROUP BY game_id, team
