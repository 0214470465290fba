-- The correlation of each difference feature with each label.
-- needs: model_frame
SELECT feature, label, count(x + y) AS n, if(isfinite(corr(x, y)), corr(x, y), NULL) AS correlation
FROM (FROM model_frame UNION ALL BY NAME SELECT NULL AS total)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^matchup_h_a_delta_')))
UNPIVOT INCLUDE NULLS (y FOR label IN (home_team_win, home_team_spread, over_under_line))
GROUP BY feature, label
