-- One row per declared test and staged row, with whether the row fails.
WITH e AS (SELECT *, count(*) OVER (PARTITION BY event_ticker) AS copies FROM {{stg_events}}),
m AS (
    SELECT
        *, count(*) OVER (PARTITION BY market_ticker) AS copies,
        event_ticker NOT IN (SELECT event_ticker FROM e WHERE event_ticker IS NOT NULL) AS is_orphan
    FROM {{stg_markets}}
),
results AS (
    SELECT 'stg_events' AS model, event_ticker AS ticker, batch_id, unnest([
        {'column_name': 'event_ticker', 'test_name': 'unique', 'value': event_ticker,
        'fails': copies > 1},
        ('event_ticker', 'not_null', event_ticker, event_ticker IS NULL),
        ('series_ticker', 'not_null', series_ticker, series_ticker IS NULL),
        ('category', 'not_null', category, category IS NULL),
        ('title', 'not_null', title, title IS NULL),
        ('category', 'accepted_values', category, category NOT IN (
            'Politics', 'Sports', 'Culture', 'Crypto', 'Climate', 'Economics', 'Mentions',
            'Companies',
            'Financials', 'Tech & Science', 'Other'
        ))
    ], recursive := true)
    FROM e
    UNION ALL
    SELECT 'stg_markets', market_ticker, batch_id, unnest([
        {'column_name': 'market_ticker', 'test_name': 'unique', 'value': market_ticker,
        'fails': copies > 1},
        ('market_ticker', 'not_null', market_ticker, market_ticker IS NULL),
        ('event_ticker', 'not_null', event_ticker, event_ticker IS NULL),
        ('status', 'not_null', status, status IS NULL),
        ('close_time', 'not_null', close_time::VARCHAR, close_time IS NULL),
        ('status', 'accepted_values', status,
            status NOT IN ('open', 'closed', 'settled', 'determined', 'finalized')),
        ('result', 'accepted_values', result, result NOT IN ('yes', 'no')),
        ('event_ticker', 'relationships', event_ticker, event_ticker IS NOT NULL AND is_orphan)
    ], recursive := true)
    FROM m
)
FROM results
