WITH null_columns AS (
    SELECT 'markets' AS feed, market_ticker AS ticker, ingested_at, raw_json, field_name, is_null
    FROM (
        UNPIVOT (
            SELECT
                market_ticker, ingested_at, raw_json,
                COLUMNS('_time$|_bid$|_ask$|_price$|^volume|^open_interest|^liquidity|^settlement') IS NULL
            FROM {{market_versions}}
        ) ON COLUMNS(* EXCLUDE (market_ticker, ingested_at, raw_json)) INTO NAME field_name VALUE is_null
    )
    UNION ALL
    SELECT
        'events', event_ticker, ingested_at, raw_json,
        unnest(['mutually_exclusive', 'available_on_brokers']),
        unnest([mutually_exclusive IS NULL, available_on_brokers IS NULL])
    FROM {{event_versions}}
),
failures AS (
    SELECT *, {{standard_json}} ->> field_name AS bad_value
    FROM (SELECT *, raw_json AS text FROM null_columns WHERE is_null)
)
SELECT
    feed, field_name, bad_value, count(*) AS occurrences, count(DISTINCT ticker) AS tickers,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM failures
WHERE bad_value IS NOT NULL
GROUP BY feed, field_name, bad_value
