-- Each model's features, label and role for each game.
-- needs: model_frame
WITH shared AS (
    SELECT *, [schedule_season, schedule_week] || ratings || rush_off || pass_off || rush_def || pass_def AS numbers
    FROM (
        SELECT
            *,
            [*COLUMNS('_(pre|qb_adj|wins|losses|wght_dvoa)$')] AS ratings,
            [*COLUMNS('rush(ing)?_off')] AS rush_off,
            [*COLUMNS('pass(ing)?_off')] AS pass_off,
            [*COLUMNS('rush(ing)?_def')] AS rush_def,
            [*COLUMNS('pass(ing)?_def')] AS pass_def
        FROM model_frame
    )
),
inputs AS (
    SELECT *, 'win' AS model, home_team_win::DOUBLE AS label, numbers || [home_team_spread] AS features FROM shared
    UNION ALL SELECT *, 'spread', home_team_spread, numbers || [over_under_line] FROM shared
    UNION ALL SELECT *, 'total', over_under_line, numbers || [home_team_spread, score_home_ewma, score_away_ewma] FROM shared
)
SELECT
    model, schedule_date, schedule_season, schedule_week, team_home_id, team_away_id,
    if(season_week = '2022_Conference', 'score', if(complete AND label IS NOT NULL, 'train', 'unused')) AS role,
    complete, label, features
FROM (SELECT *, list_count(features) = len(features) AS complete FROM inputs)
