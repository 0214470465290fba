-- Each offense's weekly red-zone trips and giveaways, and its earlier rates that season.
-- needs: offense_plays
WITH weeks AS (
    SELECT
        team, season, week,
        count(*) AS plays,
        count(*) FILTER (interception = 1 OR fumble_lost = 1) AS giveaways,
        coalesce(list(DISTINCT [game_id, drive]) FILTER (drive IS NOT NULL AND yardline_100 <= 20), []) AS trips,
        coalesce(list(DISTINCT [game_id, drive]) FILTER (drive IS NOT NULL AND touchdown = 1), []) AS scored
    FROM offense_plays
    GROUP BY ALL
)
SELECT
    *,
    sum(red_zone_touchdowns) OVER earlier / nullif(sum(red_zone_trips) OVER earlier, 0) AS prior_red_zone_rate,
    sum(giveaways) OVER earlier / sum(plays) OVER earlier AS prior_giveaway_rate
FROM (
    SELECT * EXCLUDE (trips, scored), len(trips) AS red_zone_trips, len(list_intersect(trips, scored)) AS red_zone_touchdowns
    FROM weeks
)
WINDOW earlier AS (PARTITION BY team, season ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
