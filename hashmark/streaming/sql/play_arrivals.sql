-- How many plays arrived on each day, and how late.
SELECT
    loaded_at::DATE AS load_date,
    count(*) AS rows_loaded,
    count(*) FILTER (loaded_at::DATE - game_date > 2) AS late_rows,
    count(*) FILTER (isfinite(epa) IS NOT TRUE) AS rows_without_epa,
    max(loaded_at::DATE - game_date)::INT AS max_delay_days
FROM plays
GROUP BY ALL
