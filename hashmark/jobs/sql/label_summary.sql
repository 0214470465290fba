-- Summary statistics of the three labels.
-- needs: game_features
SELECT
    label, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM (VALUES ('home_team_win'), ('home_team_spread'), ('over_under_line')) AS labels (label)
LEFT JOIN (UNPIVOT game_features ON home_team_win, home_team_spread, over_under_line INTO NAME label VALUE x) USING (label)
GROUP BY label
