-- Each game's lines, with the update that supplied any line that the odds lack.
WITH listings AS (
    SELECT
        schedule_date, team_home, team_away,
        home.team_id AS team_home_id,
        away.team_id AS team_away_id,
        schedule_season || coalesce('_' || schedule_week, '') AS season_week,
        if(isfinite(spread_favorite), spread_favorite, NULL) AS handicap,
        CASE trim(team_favorite_id, ' ')
            WHEN home.team_id THEN handicap WHEN away.team_id THEN -handicap WHEN 'PICK' THEN 0
        END AS listed_spread,
        if(isfinite(over_under_line), over_under_line, NULL) AS listed_total
    FROM game_odds
    JOIN team_names AS home ON home.team_name = team_home
    JOIN team_names AS away ON away.team_name = team_away
    WHERE schedule_season >= 2000
    QUALIFY row_number() OVER (PARTITION BY schedule_date, home.team_id, away.team_id ORDER BY team_home, team_away) = 1
),
newest AS (
    SELECT
        schedule_date, team_home, team_away,
        last(updates ORDER BY posted_at, update_id) FILTER (isfinite(home_team_spread)) AS for_spread,
        last(updates ORDER BY posted_at, update_id) FILTER (isfinite(over_under_line)) AS for_total
    FROM line_updates AS updates
    GROUP BY ALL
)
SELECT
    schedule_date, team_home_id, team_away_id, season_week,
    coalesce(listed_spread, for_spread.home_team_spread) + 0.0 AS home_team_spread,
    coalesce(listed_total, for_total.over_under_line) + 0.0 AS over_under_line,
    if(listed_spread IS NULL, for_spread.update_id, NULL) AS spread_update_id,
    if(listed_total IS NULL, for_total.update_id, NULL) AS total_update_id
FROM listings
LEFT JOIN newest USING (schedule_date, team_home, team_away)
