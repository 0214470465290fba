WITH known AS (
    SELECT DISTINCT play_id, game_id, qtr > 2 AS second_half, posteam, down, ydstogo, yardline_100, points
    FROM plays
    WHERE season BETWEEN 2000 AND 2022 AND posteam IS NOT NULL AND qtr IS NOT NULL
        AND down IS NOT NULL AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL
),
scored AS (
    SELECT known.*, coalesce(if(score.posteam = known.posteam, score.points, -score.points), 0) AS next_score
    FROM known
    ASOF LEFT JOIN (FROM known WHERE points > 0) AS score
        ON score.game_id = known.game_id AND score.second_half = known.second_half AND known.play_id <= score.play_id
),
valued AS (
    SELECT *, count(*) OVER state AS state_plays, avg(next_score) OVER state AS expected_points
    FROM scored
    WINDOW state AS (PARTITION BY down, ydstogo, yardline_100)
)
SELECT
    play_id, game_id, posteam, next_score, state_plays, expected_points,
    CASE
        WHEN points > 0 THEN points
        ELSE coalesce(if(lead(posteam) OVER half = posteam, 1, -1) * lead(expected_points) OVER half, 0)
    END - expected_points AS points_added
FROM valued
WINDOW half AS (PARTITION BY game_id, second_half ORDER BY play_id)
