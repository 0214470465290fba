-- Each game's first and last posted lines and their changes.
SELECT
    schedule_date, team_home, team_away, updates,
    spreads[1] AS first_spread,
    spreads[-1] AS last_spread,
    coalesce(len(list_filter(spreads, lambda x, i: i > 1 AND x <> spreads[i - 1])), 0) AS spread_moves,
    totals[1] AS first_total,
    totals[-1] AS last_total,
    coalesce(len(list_filter(totals, lambda x, i: i > 1 AND x <> totals[i - 1])), 0) AS total_moves
FROM (
    SELECT
        schedule_date, team_home, team_away,
        count(*) AS updates,
        list(home_team_spread ORDER BY posted_at, update_id) FILTER (isfinite(home_team_spread)) AS spreads,
        list(over_under_line ORDER BY posted_at, update_id) FILTER (isfinite(over_under_line)) AS totals
    FROM (SELECT DISTINCT * FROM line_updates)
    GROUP BY ALL
)
