WITH snapshots AS (
    SELECT DISTINCT ON (event_ticker, ingested_at) *
    FROM {{event_versions}}
    WHERE event_ticker IS NOT NULL
    ORDER BY event_ticker, ingested_at, batch_id DESC, raw_json DESC
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY event_ticker ORDER BY ingested_at)
        - row_number() OVER (PARTITION BY event_ticker, category ORDER BY ingested_at) AS island
    FROM snapshots
),
runs AS (
    SELECT event_ticker, min(ingested_at) AS valid_from, category, count(*) AS snapshots
    FROM islands GROUP BY event_ticker, category, island
)
SELECT
    event_ticker, valid_from,
    lead(valid_from) OVER (PARTITION BY event_ticker ORDER BY valid_from) AS valid_to,
    category, snapshots, valid_to IS NULL AS is_current
FROM runs
