-- The plays as a CSV archive holds them, where empty text and NA mean missing.
SELECT * REPLACE (
    nullif(nullif(posteam, ''), 'NA') AS posteam,
    nullif(nullif(defteam, ''), 'NA') AS defteam,
    if(isfinite(epa), epa, NULL) AS epa,
    nullif(nullif(play_text, ''), 'NA') AS play_text
)
FROM plays
WHERE season BETWEEN 2000 AND 2022
