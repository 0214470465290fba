-- Every schedule row with the number of its week, or null for an unusable label.
SELECT
    *,
    if(
        regexp_full_match(schedule_week, ' *[0-9]{1,2} *'),
        try_cast(schedule_week AS INT),
        if(schedule_season < 2021, 17, 18) + CASE
            WHEN schedule_week IN ('Wildcard', 'WildCard') THEN 1
            WHEN schedule_week = 'Division' THEN 2
            WHEN schedule_week = 'Conference' THEN 3
            WHEN schedule_week IN ('Superbowl', 'SuperBowl') THEN 4
        END
    ) AS week_number
FROM game_schedule
