WITH learned AS MATERIALIZED {{isotonic_recalibration}}
SELECT
    m.market_ticker, c.category, m.status, m.last_price / 100 AS predicted_prob,
    (
        SELECT coalesce(max(l.fitted_prob) FILTER (l.last_price <= m.last_price), min(l.fitted_prob))
        FROM learned AS l
        WHERE l.category = c.category
    ) AS fitted_prob
FROM {{stg_markets}} AS m
JOIN {{market_categories}} AS c ON c.market_ticker IS NOT DISTINCT FROM m.market_ticker
WHERE m.last_price != 0
    AND coalesce(m.result NOT IN ('yes', 'no'), true)
    AND coalesce(m.status NOT IN ('determined', 'settled', 'finalized'), true)
