WITH prices AS (
    SELECT
        m.*,
        (TRY_CAST(doc ->> 'last_price_dollars' AS DECIMAL(10, 6)) * 100)::DECIMAL(10, 4)
            AS price_from_dollars
    FROM {{stg_markets}} AS m
    JOIN {{latest_market_documents}} AS d ON d.market_ticker IS NOT DISTINCT FROM m.market_ticker
)
SELECT
    market_ticker, batch_id, last_price, price_from_dollars,
    if(last_price IS NULL, 'recoverable', 'conflict') AS finding,
    coalesce(status IN ('determined', 'settled', 'finalized') AND result IN ('yes', 'no'), false)
        AS affects_marts
FROM prices
WHERE price_from_dollars IS NOT NULL AND price_from_dollars IS DISTINCT FROM last_price
