-- Every raw market row in typed columns.
WITH documents AS (
    SELECT *, {{standard_json}} AS doc FROM (SELECT *, raw_json AS text FROM raw_markets)
),
fields AS (
    SELECT
        *,
        list_transform(
            json_extract_string(doc, [
                'open_time', 'close_time', 'created_time', 'expiration_time',
                'expected_expiration_time'
            ]),
            lambda t: CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
                THEN TRY_CAST(regexp_extract(t, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
            END
        ) AS times,
        list_transform(
            json_extract_string(doc, [
                'yes_bid', 'yes_ask', 'last_price', 'previous_price', 'no_bid', 'no_ask',
                'volume', 'volume_24h', 'open_interest', 'liquidity', 'settlement_value'
            ]),
            lambda n: CASE WHEN regexp_full_match(n, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN n END
        ) AS numbers
    FROM documents
)
SELECT
    doc ->> 'ticker' AS market_ticker, doc ->> 'event_ticker' AS event_ticker,
    doc ->> 'series_ticker' AS series_ticker, doc ->> 'title' AS title,
    doc ->> 'subtitle' AS subtitle,
    doc ->> 'category' AS category, doc ->> 'market_type' AS market_type,
    doc ->> 'status' AS status,
    times[1] AS open_time, times[2] AS close_time, times[3] AS created_time,
    times[4] AS expiration_time, times[5] AS expected_expiration_time,
    TRY_CAST(numbers[1] AS DECIMAL(10, 4)) AS yes_bid,
    TRY_CAST(numbers[2] AS DECIMAL(10, 4)) AS yes_ask,
    TRY_CAST(numbers[3] AS DECIMAL(10, 4)) AS last_price,
    TRY_CAST(numbers[4] AS DECIMAL(10, 4)) AS previous_price,
    TRY_CAST(numbers[5] AS DECIMAL(10, 4)) AS no_bid,
    TRY_CAST(numbers[6] AS DECIMAL(10, 4)) AS no_ask,
    TRY_CAST(numbers[7] AS DECIMAL(20, 0)) AS volume,
    TRY_CAST(numbers[8] AS DECIMAL(20, 0)) AS volume_24h,
    TRY_CAST(numbers[9] AS DECIMAL(20, 0)) AS open_interest,
    TRY_CAST(numbers[10] AS DECIMAL(20, 4)) AS liquidity,
    doc ->> 'result' AS result, TRY_CAST(numbers[11] AS DECIMAL(10, 4)) AS settlement_value,
    ingested_at, batch_id, raw_json
FROM fields
