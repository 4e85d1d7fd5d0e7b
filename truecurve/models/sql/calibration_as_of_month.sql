WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(ingested_at)), max(ingested_at), INTERVAL 1 MONTH
    ))::DATE AS as_of_month
    FROM raw_markets
),
markets_then AS (
    SELECT DISTINCT ON (as_of_month, market_ticker) as_of_month, event_ticker, status, result,
        last_price
    FROM months JOIN {{market_versions}} ON ingested_at < as_of_month + INTERVAL 1 MONTH
    ORDER BY as_of_month, market_ticker, ingested_at DESC, batch_id DESC, raw_json DESC
),
events_then AS (
    SELECT DISTINCT ON (as_of_month, event_ticker) as_of_month, event_ticker, category
    FROM months JOIN {{event_versions}} ON ingested_at < as_of_month + INTERVAL 1 MONTH
    ORDER BY as_of_month, event_ticker, ingested_at DESC, batch_id DESC, raw_json DESC
),
scored AS (
    SELECT
        m.as_of_month, coalesce(e.category, r.rule_category) AS category,
        (last_price::DECIMAL(18, 4) * 10000)::HUGEINT AS price,
        1000000 * (result = 'yes')::INT AS outcome
    FROM markets_then AS m
    JOIN {{ticker_rules}} AS r ON r.event_ticker IS NOT DISTINCT FROM m.event_ticker
    LEFT JOIN events_then AS e ON e.as_of_month = m.as_of_month AND e.event_ticker = m.event_ticker
    WHERE status IN ('determined', 'settled', 'finalized') AND result IN ('yes', 'no')
        AND last_price IS NOT NULL
),
sums AS (
    SELECT
        as_of_month, category, count(*) AS total_markets,
        [sum(price) * 1000000, sum(outcome) * 1000000, sum((price - outcome) * (price - outcome))]
            AS totals
    FROM scored GROUP BY as_of_month, category
)
SELECT
    as_of_month, category, total_markets,
    means[1] AS avg_predicted_prob, means[2] AS avg_actual_outcome, means[3] AS avg_brier_score
FROM (
    SELECT *, list_transform(
        totals, lambda s: sign(s) * ((2 * abs(s) + total_markets * 100000000) // (total_markets * 200000000)) / 1e4
    ) AS means
    FROM sums
)
