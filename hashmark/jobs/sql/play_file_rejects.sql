-- The lines of the delivered play files that cannot be loaded.
-- needs: parsed_play_lines
SELECT file_name, line_no, reason, line_text FROM parsed_play_lines WHERE reason IS NOT NULL
