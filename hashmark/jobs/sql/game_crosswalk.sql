-- Each game with its result and its plays. DuckDB has no NFKC; of its effects, this has only that on no-break spaces.
WITH spellings AS (
    SELECT team_name, trim(lower(replace(nfc_normalize(team_name), chr(160), ' ')), ' ') AS plain
    FROM (SELECT team_name FROM team_names UNION SELECT unnest([team_home, team_away]) FROM game_schedule)
),
sole AS (
    SELECT plain, min(team_id) AS sole_id FROM team_names JOIN spellings USING (team_name)
    GROUP BY plain HAVING count(DISTINCT team_id) = 1
),
ids AS (
    SELECT team_name, coalesce(team_id, sole_id) AS id
    FROM spellings LEFT JOIN team_names USING (team_name) LEFT JOIN sole USING (plain)
),
games AS (
    SELECT DISTINCT schedule_date, home.id AS team_home_id, away.id AS team_away_id
    FROM game_schedule JOIN ids home ON home.team_name = team_home JOIN ids away ON away.team_name = team_away
    WHERE schedule_season >= 2000 AND home.id <> away.id
),
results AS (
    SELECT games.*, game_date AS result_date, team1 = team_away_id AS swapped,
        if(swapped, score2, score1) AS score_home, if(swapped, score1, score2) AS score_away
    FROM games LEFT JOIN elo_games
        ON list_sort([team1, team2]) = list_sort([team_home_id, team_away_id]) AND abs(game_date - schedule_date) <= 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY schedule_date, team_home_id, team_away_id ORDER BY game_date <> schedule_date, game_date, swapped
    )
),
feed AS (
    SELECT DISTINCT play_id, game_id, game_date, coalesce(points, 0) AS points,
        if(posteam = 'LA', 'LAR', posteam) AS offense, if(defteam = 'LA', 'LAR', defteam) AS defense
    FROM plays
),
totals AS (
    SELECT results.*, game_id,
        sum(points * (offense = team_home_id)::INT)::BIGINT AS play_points_home,
        sum(points * (offense = team_away_id)::INT)::BIGINT AS play_points_away
    FROM results LEFT JOIN feed
        ON game_date = schedule_date AND list_sort([offense, defense]) = list_sort([team_home_id, team_away_id])
    GROUP BY ALL
)
SELECT *, abs(play_points_home - score_home) + abs(play_points_away - score_away) = 0 AS scores_agree
FROM totals
QUALIFY 1 = row_number() OVER (PARTITION BY schedule_date, team_home_id, team_away_id ORDER BY game_id)
