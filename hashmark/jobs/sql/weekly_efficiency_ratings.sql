-- Each team's success above expectation going into every week, adjusted for its opponents.
WITH known AS (
    SELECT DISTINCT play_id, season, week, down, ydstogo,
        if(posteam = 'LA', 'LAR', posteam) AS attacker, if(defteam = 'LA', 'LAR', defteam) AS defender,
        (100 * yards_gained::BIGINT >= ydstogo::BIGINT * CASE down WHEN 1 THEN 45 WHEN 2 THEN 60 ELSE 100 END)::INT AS success
    FROM plays
    WHERE season BETWEEN 2000 AND 2022 AND (rush_attempt = 1 OR pass_attempt = 1)
        AND COLUMNS('^(posteam|defteam|down|ydstogo|yards_gained)$') IS NOT NULL
),
valued AS (
    SELECT season, last_week, attacker, defender, pow(0.9, last_week - week) AS weight,
        success - avg(success) OVER (PARTITION BY season, last_week, down, ydstogo) AS value
    FROM known JOIN (SELECT DISTINCT season, week AS last_week FROM known) USING (season)
    WHERE week <= last_week
),
adjusted AS (
    SELECT season, last_week, weight, attacker AS team,
        value - avg(value) OVER (PARTITION BY season, last_week, defender) AS gained
    FROM valued
    UNION ALL BY NAME
    SELECT season, last_week, weight, defender AS team,
        value - avg(value) OVER (PARTITION BY season, last_week, attacker) AS allowed
    FROM valued
)
SELECT season, last_week + 1 AS week, team, count(gained) AS offense_plays, count(allowed) AS defense_plays,
    weighted_avg(gained, weight) AS offense, weighted_avg(allowed, weight) AS defense
FROM adjusted
GROUP BY season, last_week, team
