-- Wins, losses and ties from each weekly record text.
SELECT
    season, week, team,
    parts[1]::INT AS wins,
    parts[2]::INT AS losses,
    parts[3]::INT AS ties,
    w_l IS NOT NULL AND parts IS NULL AS malformed
FROM (
    SELECT DISTINCT
        season, week, team, w_l,
        if(regexp_full_match(w_l, ' *[0-9]{1,3}(-[0-9]{1,3}){1,2} *'), string_split(trim(w_l, ' '), '-'), NULL) AS parts
    FROM team_ratings
)
