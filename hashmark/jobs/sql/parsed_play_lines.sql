-- Every record of the delivered play files, typed or with the reason for rejecting it.
WITH split_lines AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS sound,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM play_file_lines
),
headers AS (
    SELECT file_name, line_text AS header, fields AS names
    FROM split_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
),
records AS (
    SELECT
        *,
        list_transform(
            ['play_id', 'season', 'week', 'rush_attempt', 'pass_attempt', 'epa', 'posteam', 'defteam'],
            lambda name: nullif(nullif(fields[list_position(names, name)], ''), 'NA')
        ) AS texts
    FROM split_lines
    JOIN headers USING (file_name)
    WHERE line_text NOT IN ('', header)
),
numbers AS (
    SELECT
        *,
        list_transform(texts, lambda field: if(regexp_full_match(field, '[0-9]+'), field, NULL)) AS digits,
        if(regexp_full_match(texts[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), try_cast(texts[6] AS DOUBLE), NULL) AS number
    FROM records
)
SELECT
    file_name, line_no,
    try_cast(digits[1] AS BIGINT) AS play_id,
    try_cast(digits[2] AS INT) AS season,
    try_cast(digits[3] AS INT) AS week,
    texts[7] AS posteam,
    texts[8] AS defteam,
    try_cast(digits[4] AS INT) AS rush_attempt,
    try_cast(digits[5] AS INT) AS pass_attempt,
    if(isfinite(number), number, NULL) AS epa,
    CASE
        WHEN NOT sound OR len(fields) <> len(names) THEN 'shape'
        WHEN list_count([play_id, season, week, rush_attempt, pass_attempt, epa]) < list_count(texts[:6]) THEN 'number'
        WHEN list_count(texts[:3]) < 3 THEN 'missing_key'
    END AS reason,
    line_text
FROM numbers
