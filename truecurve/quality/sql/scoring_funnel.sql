WITH fates AS (
    SELECT
        c.category, volume,
        CASE
            WHEN coalesce(status, '') NOT IN ('determined', 'settled', 'finalized') THEN 'not_settled'
            WHEN coalesce(result, '') NOT IN ('yes', 'no') THEN 'no_outcome'
            WHEN last_price IS NULL THEN 'no_price'
            ELSE 'scored'
        END AS fate
    FROM {{stg_markets}} AS m
    JOIN {{market_categories}} AS c ON c.market_ticker IS NOT DISTINCT FROM m.market_ticker
)
SELECT
    category, fate, count(*) AS markets,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS share,
    sum(volume)::DECIMAL(30, 0) AS total_volume
FROM fates
GROUP BY category, fate
