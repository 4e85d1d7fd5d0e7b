SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY abs(miss) DESC, volume DESC, market_ticker NULLS LAST)::INT
        AS upset_rank,
    market_ticker, title, p AS predicted_prob, y::DOUBLE AS actual_outcome, brier AS brier_score,
    volume
FROM {{scored_markets}}
WHERE volume > 0 AND p BETWEEN 0 AND 1
QUALIFY upset_rank <= 20
