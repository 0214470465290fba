-- The weighted mean of weekly EPA so far, with span 10.
-- needs: epa_histories
SELECT
    series, team, season, week, epa,
    list_sum(list_transform(history, lambda x, age: x * pow(9 / 11, age)))
        / list_sum(list_transform(history, lambda x, age: if(x IS NULL, NULL, pow(9 / 11, age)))) AS level
FROM epa_histories
WHERE NOT is_forecast
