-- The error of form as a forecast of weekly EPA, for each span rule.
-- needs: epa_histories
WITH candidates AS (
    SELECT *, unnest(['dynamic', '4', '10', '20', '40']) AS span_rule, unnest([greatest(week, 10), 4, 10, 20, 40]) AS span
    FROM epa_histories
),
misses AS (
    SELECT
        series, span_rule,
        epa - list_sum(list_transform(history[2:], lambda x, age: x * pow((span - 1) / (span + 1), age)))
            / list_sum(list_transform(history[2:], lambda x, age: if(x IS NULL, NULL, pow((span - 1) / (span + 1), age)))) AS miss
    FROM candidates
)
SELECT series, span_rule, count(miss) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM misses
GROUP BY ALL
