SELECT DISTINCT ON (market_ticker)
    market_ticker, ingested_at AS settled_at, result, last_price::DOUBLE / 100 AS predicted_prob,
    (last_price::DOUBLE / 100 - (result = 'yes')::INT) ^ 2 AS brier_score,
    count(DISTINCT result) OVER (PARTITION BY market_ticker) > 1 AS is_contradicted
FROM {{market_versions}}
WHERE market_ticker IS NOT NULL AND last_price IS NOT NULL
    AND status IN ('determined', 'settled', 'finalized') AND result IN ('yes', 'no')
ORDER BY market_ticker, ingested_at, batch_id, raw_json
