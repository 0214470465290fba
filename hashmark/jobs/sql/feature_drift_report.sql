-- The stability of each model feature in each season, over the deciles of all earlier seasons.
-- needs: model_frame
WITH numbers AS (
    SELECT schedule_season AS season, round(COLUMNS(
        '^(schedule_week|home_team_spread|over_under_line)$|_(pre|qb_adj|wins|losses|wght_dvoa|ewma)$|(rush|pass)(ing)?_(off|def)'
    )::DOUBLE, 9)
    FROM model_frame
),
cells AS (FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE season)))),
compared AS (
    SELECT feature, later AS season, cells.season = later AS own, value
    FROM cells JOIN (SELECT DISTINCT season AS later FROM numbers) ON cells.season <= later
    WHERE later > (SELECT min(season) FROM numbers)
),
summary AS (
    SELECT feature, season, count(value) FILTER (own) AS n, count(value) FILTER (NOT own) AS baseline_n,
        avg((value IS NULL)::INT) FILTER (own) AS missing_share,
        avg((value IS NULL)::INT) FILTER (NOT own) AS baseline_missing_share,
        list(value ORDER BY value) FILTER (NOT own AND value IS NOT NULL) AS ascending
    FROM compared
    GROUP BY ALL
),
deciles AS (SELECT feature, season, [ascending[(k * baseline_n + 9) // 10] FOR k IN range(1, 10)] AS edges FROM summary),
counts AS (
    SELECT feature, season, len([edge FOR edge IN edges IF edge < value]) AS bin,
        count(*) FILTER (own) AS in_season, count(*) FILTER (NOT own) AS in_baseline
    FROM compared JOIN deciles USING (feature, season)
    WHERE value IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT summary.* EXCLUDE (ascending),
        (coalesce(in_season, 0) + 0.5) / (n + 5) AS a, (coalesce(in_baseline, 0) + 0.5) / (baseline_n + 5) AS b
    FROM summary CROSS JOIN range(10) AS bins (bin) LEFT JOIN counts USING (feature, season, bin)
)
SELECT *, psi > 0.25 AS drifted
FROM (SELECT * EXCLUDE (a, b), sum((a - b) * ln(a / b)) FILTER (n > 0 AND baseline_n > 0) AS psi FROM shares GROUP BY ALL)
