-- The twice-smoothed moving mean of weekly points.
-- needs: team_week_scores
WITH means AS (
    SELECT
        team_id, season, week, score,
        avg(score) OVER (PARTITION BY team_id, season ORDER BY week ROWS 4 PRECEDING) AS sma
    FROM team_week_scores
),
smoothed AS (
    SELECT
        *,
        round(0.4 * score + 0.6 * lag(sma) OVER history, 2) AS smooth1,
        round(0.4 * score + 0.6 * round(0.4 * lag(score) OVER history + 0.6 * lag(sma, 2) OVER history, 2), 2) AS smooth2
    FROM means
    WINDOW history AS (PARTITION BY team_id ORDER BY season, week)
)
SELECT *, coalesce(lag(smooth2) OVER (PARTITION BY team_id ORDER BY season, week), smooth1) AS forecast
FROM smoothed
