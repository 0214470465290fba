-- Read, stored, repeated and incomplete rows of each game source.
WITH distinct_rows (source_table, copies, numbers) AS (
    SELECT 'game_schedule', copies, []::DOUBLE[]
    FROM (SELECT *, count(*) AS copies FROM game_schedule GROUP BY ALL)
    UNION ALL
    SELECT 'team_names', copies, []::DOUBLE[]
    FROM (SELECT *, count(*) AS copies FROM team_names GROUP BY ALL)
    UNION ALL
    SELECT 'elo_games', copies, [*COLUMNS('(_pre|_adj)$')]
    FROM (SELECT *, count(*) AS copies FROM elo_games GROUP BY ALL)
    UNION ALL
    SELECT 'team_ratings', copies, [*COLUMNS('dvoa$')]
    FROM (SELECT *, count(*) AS copies FROM team_ratings GROUP BY ALL)
    UNION ALL
    SELECT 'game_odds', copies, [*COLUMNS('^(spread_favorite|over_under_line)$')]
    FROM (SELECT *, count(*) AS copies FROM game_odds GROUP BY ALL)
    UNION ALL
    SELECT 'line_updates', copies, [*COLUMNS('^(home_team_spread|over_under_line)$')]
    FROM (SELECT *, count(*) AS copies FROM line_updates GROUP BY ALL)
)
SELECT
    source_table,
    coalesce(sum(copies), 0)::BIGINT AS rows_read,
    count(copies) AS rows_stored,
    count(*) FILTER (copies > 1) AS repeated_rows,
    count(*) FILTER (len(list_filter(numbers, lambda x: isfinite(x))) < len(numbers)) AS incomplete_rows
FROM (SELECT unnest(['game_schedule', 'team_names', 'elo_games', 'team_ratings', 'game_odds', 'line_updates']) AS source_table)
LEFT JOIN distinct_rows USING (source_table)
GROUP BY source_table
