WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY market_ticker ORDER BY ingested_at)
        - row_number() OVER (PARTITION BY market_ticker, status, result ORDER BY ingested_at)
            AS island
    FROM {{market_snapshots}}
),
runs AS (
    SELECT market_ticker, min(ingested_at) AS valid_from, status, result, count(*) AS snapshots
    FROM islands GROUP BY market_ticker, status, result, island
)
SELECT
    market_ticker, valid_from,
    lead(valid_from) OVER (PARTITION BY market_ticker ORDER BY valid_from) AS valid_to,
    status, result, snapshots, valid_to IS NULL AS is_current
FROM runs
