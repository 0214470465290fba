-- One row per team and week, with the parsed record and missing ratings as null.
-- needs: team_records
SELECT
    season, week, team, wins, losses, ties,
    if(isfinite(total_dvoa), total_dvoa, NULL) AS total_dvoa, total_dvoa_rank,
    if(isfinite(weighted_dvoa), weighted_dvoa, NULL) AS weighted_dvoa, weighted_dvoa_rank,
    if(isfinite(off_dvoa), off_dvoa, NULL) AS off_dvoa, off_dvoa_rank,
    if(isfinite(off_weighted_dvoa), off_weighted_dvoa, NULL) AS off_weighted_dvoa, off_weighted_dvoa_rank,
    if(isfinite(def_dvoa), def_dvoa, NULL) AS def_dvoa, def_dvoa_rank,
    if(isfinite(def_weighted_dvoa), def_weighted_dvoa, NULL) AS def_weighted_dvoa, def_weighted_dvoa_rank,
    if(isfinite(st_dvoa), st_dvoa, NULL) AS st_dvoa, st_dvoa_rank,
    if(isfinite(st_weighted_dvoa), st_weighted_dvoa, NULL) AS st_weighted_dvoa, st_weighted_dvoa_rank
FROM (SELECT DISTINCT * FROM team_ratings)
JOIN team_records USING (season, week, team)
