-- Each game's lines for the home side, with the gaps filled from updates.
-- needs: sourced_lines
SELECT * EXCLUDE (spread_update_id, total_update_id) FROM sourced_lines
