-- The scorable staged markets. price and miss are p and y - p as exact counts of millionths.
SELECT
    m.* REPLACE (c.category AS category),
    c.rule_category,
    (m.result = 'yes')::INT AS y,
    (m.last_price::DECIMAL(18, 4) * 10000)::HUGEINT AS price,
    1000000 * y - price AS miss,
    price / 1e6 AS p,
    miss * miss / 1e12 AS brier,
    least(greatest(price // 100000, 0), 9)::INT AS decile,
    printf('%02d-%d%%', 10 * decile, 10 * decile + 10) AS probability_bucket
FROM {{stg_markets}} AS m
JOIN {{market_categories}} AS c ON c.market_ticker IS NOT DISTINCT FROM m.market_ticker
WHERE m.status IN ('determined', 'settled', 'finalized') AND m.result IN ('yes', 'no')
    AND m.last_price IS NOT NULL
