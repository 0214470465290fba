-- Each delivered file's layout, and what became of its lines.
-- needs: play_files_load, play_file_rejects
SELECT
    file_name,
    header,
    array_to_string(
        list_filter(
            ['play_id', 'season', 'week', 'posteam', 'defteam', 'rush_attempt', 'pass_attempt', 'epa'],
            lambda name: NOT list_has_any(string_split(header, ','), [name, '"' || name || '"'])
        ),
        ','
    ) AS missing_columns,
    lines,
    accepted,
    rejected,
    lines - accepted - rejected AS skipped
FROM (
    SELECT
        file_name,
        arg_min(play_file_lines.line_text, line_no) AS header,
        count(*) - 1 AS lines,
        count(play_id) AS accepted,
        count(reason) AS rejected
    FROM play_file_lines
    LEFT JOIN play_files_load USING (file_name, line_no)
    LEFT JOIN play_file_rejects USING (file_name, line_no)
    GROUP BY file_name
)
