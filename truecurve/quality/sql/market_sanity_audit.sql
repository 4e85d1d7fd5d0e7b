FROM (
    SELECT
        market_ticker,
        unnest([
            CASE WHEN list_bool_or([
                cents NOT BETWEEN 0 AND 100
                FOR cents IN [yes_bid, yes_ask, no_bid, no_ask, last_price, previous_price]
            ]) THEN 'price_range' END,
            CASE WHEN yes_bid > yes_ask THEN 'crossed_quote' END,
            CASE WHEN yes_bid + no_ask <> 100 OR yes_ask + no_bid <> 100 THEN 'sides_disagree' END,
            CASE WHEN volume < 0 THEN 'negative_volume' END,
            CASE WHEN volume = 0 AND last_price IS NOT NULL THEN 'price_without_trades' END,
            CASE WHEN (result = 'yes' AND settlement_value <> 100) OR (result = 'no' AND settlement_value <> 0)
                THEN 'settlement_mismatch' END
        ]) AS problem,
        batch_id,
        coalesce(
            status IN ('determined', 'settled', 'finalized') AND result IN ('yes', 'no')
                AND last_price IS NOT NULL,
            false
        ) AS is_scored
    FROM {{stg_markets}}
)
WHERE problem IS NOT NULL
