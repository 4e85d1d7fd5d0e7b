-- The whole document of each market's last version.
SELECT market_ticker, {{standard_json}} AS doc
FROM (
    SELECT DISTINCT ON (market_ticker) market_ticker, raw_json AS text
    FROM {{market_versions}}
    ORDER BY market_ticker, ingested_at DESC, batch_id DESC, raw_json DESC
)
