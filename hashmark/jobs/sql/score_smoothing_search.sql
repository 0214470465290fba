-- The error of the unrounded score forecast for each window length and smoothing factor.
-- needs: team_week_scores
WITH means AS (
    SELECT
        *,
        avg(score) OVER (PARTITION BY window_rows, alpha, team_id, season ORDER BY week ROWS window_rows - 1 PRECEDING) AS sma
    FROM (
        SELECT *, unnest([0.1, 0.2, 0.4, 0.6]::DOUBLE[]) AS alpha
        FROM (SELECT *, unnest([3, 5, 8]) AS window_rows FROM (FROM team_week_scores UNION ALL BY NAME SELECT 0 AS games))
    )
),
misses AS (
    SELECT
        window_rows, alpha,
        alpha * lag(score, 2) OVER history + (1 - alpha) * lag(sma, 3) OVER history AS first_step,
        if(games = 1, score, NULL) - (alpha * lag(score) OVER history + (1 - alpha) * first_step) AS miss
    FROM means
    WINDOW history AS (PARTITION BY window_rows, alpha, team_id ORDER BY season, week)
)
SELECT window_rows, alpha, count(miss) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM misses
GROUP BY ALL
