WITH versions AS MATERIALIZED (
    SELECT
        *,
        bool_or(strftime(ingested_at, '%Y-%m') = '2025-10') OVER (PARTITION BY feed, batch_id)
            AS withdrawn,
        row_number() OVER (ORDER BY ingested_at, batch_id, raw_json) AS version_no
    FROM (
        SELECT 'markets' AS feed, market_ticker AS ticker, ingested_at, batch_id, raw_json
        FROM {{market_versions}}
        UNION ALL
        SELECT 'events', event_ticker, ingested_at, batch_id, raw_json FROM {{event_versions}}
    )
),
tickers AS (
    SELECT
        feed, ticker, count(*) FILTER (withdrawn) AS withdrawn_rows,
        CASE
            WHEN bool_and(withdrawn) THEN 'removed'
            WHEN arg_max(withdrawn, version_no) THEN 'reverted'
            ELSE 'kept'
        END AS effect,
        arg_max(batch_id, version_no) FILTER (NOT withdrawn) AS current_batch_id
    FROM versions
    GROUP BY feed, ticker
    HAVING bool_or(withdrawn)
),
repaired AS (SELECT feed, ingested_at, batch_id, raw_json FROM versions WHERE NOT withdrawn)
FROM {{repair_outcome}}
