-- The sound lines of the delivered play files.
-- needs: parsed_play_lines
SELECT * EXCLUDE (reason, line_text) FROM parsed_play_lines WHERE reason IS NULL AND season BETWEEN 2000 AND 2022
