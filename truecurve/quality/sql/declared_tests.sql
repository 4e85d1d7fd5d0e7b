-- The 14 column tests with their severities.
FROM (VALUES
    ('stg_events', 'event_ticker', 'unique', 'error'),
    ('stg_events', 'event_ticker', 'not_null', 'error'),
    ('stg_events', 'series_ticker', 'not_null', 'error'),
    ('stg_events', 'category', 'not_null', 'error'),
    ('stg_events', 'category', 'accepted_values', 'warn'),
    ('stg_events', 'title', 'not_null', 'error'),
    ('stg_markets', 'market_ticker', 'unique', 'error'),
    ('stg_markets', 'market_ticker', 'not_null', 'error'),
    ('stg_markets', 'event_ticker', 'not_null', 'error'),
    ('stg_markets', 'event_ticker', 'relationships', 'warn'),
    ('stg_markets', 'status', 'not_null', 'error'),
    ('stg_markets', 'status', 'accepted_values', 'error'),
    ('stg_markets', 'result', 'accepted_values', 'warn'),
    ('stg_markets', 'close_time', 'not_null', 'error')
) AS tests (model, column_name, test_name, severity)
