WITH early AS (
    SELECT DISTINCT ON (m.market_ticker, horizon_days)
        m.category, horizon_days, m.y, m.brier, v.last_price::DOUBLE / 100 AS early_prob
    FROM (SELECT *, unnest([1, 7, 30]) AS horizon_days FROM {{scored_markets}}) AS m
    JOIN {{market_versions}} AS v
        ON v.market_ticker = m.market_ticker
            AND v.ingested_at <= m.close_time - to_days(horizon_days)
    WHERE v.last_price IS NOT NULL
    ORDER BY m.market_ticker, horizon_days, v.ingested_at DESC, v.batch_id DESC, v.raw_json DESC
)
SELECT
    category, horizon_days, count(*) AS markets, avg(early_prob) AS avg_early_prob,
    avg(y) AS avg_actual_outcome, avg((early_prob - y) ^ 2) AS early_brier_score,
    avg(brier) AS final_brier_score
FROM early
GROUP BY category, horizon_days
