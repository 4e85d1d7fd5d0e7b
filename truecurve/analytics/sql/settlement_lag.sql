WITH lags AS (
    SELECT category, (epoch_us(settled_at) - epoch_us(close_time)) / 3.6e9 AS hours
    FROM {{scored_markets}}
    JOIN (
        SELECT market_ticker, min(ingested_at) AS settled_at FROM {{market_versions}}
        WHERE status IN ('determined', 'settled', 'finalized') GROUP BY market_ticker
    ) USING (market_ticker)
    WHERE close_time >= (SELECT min(ingested_at) FROM raw_markets)
)
SELECT
    category, count(*) AS markets, avg(hours) AS avg_hours,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
    list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours,
    max(hours) AS max_hours
FROM lags
GROUP BY category
