-- Games and points per team and week.
-- needs: team_game_log
SELECT team_id, schedule_season AS season, schedule_week AS week, count(*) AS games, sum(points_for)::BIGINT AS score
FROM team_game_log
GROUP BY ALL
