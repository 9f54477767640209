WITH @one_to_one,
lags AS (SELECT account, list(CAST(lag AS int) ORDER BY lag) AS days FROM pairs WHERE lag IS NOT NULL GROUP BY account)
SELECT account, len(days) AS pair_count, list_avg(days) AS mean_lag, days[(len(days) * 50 + 99) // 100] AS median_lag,
    days[(len(days) * 95 + 99) // 100] AS p95_lag, days[-1] AS max_lag, len([d FOR d IN days IF d > 3]) AS slow_count
FROM lags
