-- Each play with a known offense once, under its team id.
SELECT DISTINCT * EXCLUDE (play_text), if(posteam = 'LA', 'LAR', posteam) AS team
FROM plays
WHERE season BETWEEN 2000 AND 2022 AND posteam IS NOT NULL
