-- Every posted line of a finished game, settled.
SELECT
    *,
    (score_home + home_team_spread > score_away)::INT AS home_cover,
    (score_home + score_away < over_under_line)::INT AS under_cover
FROM (
    SELECT DISTINCT
        update_id, schedule_date, team1 AS team_home_id, team2 AS team_away_id,
        if(isfinite(home_team_spread), home_team_spread, NULL) AS home_team_spread,
        if(isfinite(over_under_line), over_under_line, NULL) AS over_under_line,
        score1 AS score_home, score2 AS score_away
    FROM line_updates
    JOIN team_names AS home ON home.team_name = team_home
    JOIN team_names AS away ON away.team_name = team_away
    JOIN elo_games ON game_date = schedule_date AND team1 = home.team_id AND team2 = away.team_id
    WHERE score1 + score2 IS NOT NULL
)
