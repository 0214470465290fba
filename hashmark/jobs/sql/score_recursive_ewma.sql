-- The fully recursive average of weekly points.
-- needs: team_week_scores
WITH histories AS (
    SELECT *, list(score::DOUBLE) FILTER (score IS NOT NULL) OVER (PARTITION BY team_id ORDER BY season, week) AS scores
    FROM team_week_scores
),
levels AS (
    SELECT team_id, season, week, score, list_reduce(scores, lambda so_far, next: 0.4 * next + 0.6 * so_far) AS level
    FROM histories
)
SELECT *, lag(level) OVER (PARTITION BY team_id ORDER BY season, week) AS forecast
FROM levels
