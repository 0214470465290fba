-- The weighted mean of earlier weekly EPA, under a span that depends on the week.
-- needs: epa_histories
SELECT
    series, team, season, week, is_forecast, epa, history[2] AS epa_shifted, span,
    list_sum(list_transform(history[2:], lambda x, age: x * pow((span - 1) / (span + 1), age)))
        / list_sum(list_transform(history[2:], lambda x, age: if(x IS NULL, NULL, pow((span - 1) / (span + 1), age)))) AS form
FROM (SELECT *, greatest(week, 10) AS span FROM epa_histories)
