WITH numbered AS (
    SELECT
        market_ticker, ingested_at, batch_id, raw_json,
        row_number() OVER (PARTITION BY market_ticker ORDER BY ingested_at, batch_id, raw_json)
            AS place
    FROM {{market_versions}}
),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY market_ticker, raw_json ORDER BY place)
        AS island
    FROM numbered
)
SELECT
    market_ticker,
    row_number() OVER (PARTITION BY market_ticker ORDER BY min(place)) AS run_no,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    arg_max(batch_id, place) AS last_batch_id, count(*) AS copies, raw_json
FROM islands
GROUP BY market_ticker, raw_json, island
