-- Each team's season against the spread and the over/under line.
-- needs: team_game_log, game_covers
SELECT
    team_id, schedule_season AS season,
    count(*) AS games,
    count(*) FILTER (handicapped > points_against) AS covers,
    count(*) FILTER (handicapped = points_against) AS pushes,
    count(*) FILTER (handicapped < points_against) AS fails,
    covers / nullif(covers + fails, 0) AS cover_rate,
    avg(under_cover) AS under_rate
FROM (
    SELECT *, points_for + if(side = 'home', home_team_spread, -home_team_spread) AS handicapped
    FROM team_game_log
    JOIN game_covers USING (schedule_date, schedule_season, schedule_week, team_home_id, team_away_id)
    WHERE result IS NOT NULL
)
GROUP BY team_id, schedule_season
