-- Each team's regular-season record and rank in its league.
-- needs: team_game_log
WITH records AS (
    SELECT
        team_id, schedule_season AS season, league_id,
        count(*) FILTER (result = 'W') AS wins,
        count(*) FILTER (result = 'L') AS losses,
        count(*) FILTER (result = 'T') AS ties,
        sum(points_for)::BIGINT AS points_for,
        sum(points_against)::BIGINT AS points_against,
        (wins + ties / 2) / count(*) AS win_share
    FROM team_game_log
    LEFT JOIN teams USING (team_id)
    WHERE result IS NOT NULL AND schedule_week <= if(schedule_season < 2021, 17, 18)
    GROUP BY team_id, schedule_season, league_id
)
SELECT *, if(league_id IS NULL, NULL, rank() OVER league)::INT AS league_rank
FROM records
WINDOW league AS (PARTITION BY league_id, season ORDER BY win_share DESC, points_for - points_against DESC)
