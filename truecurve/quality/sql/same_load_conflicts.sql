SELECT
    feed, ticker, ingested_at, count(*) AS copies, count(DISTINCT raw_json) AS distinct_documents,
    count(DISTINCT raw_json) > 1 AS is_conflict,
    ingested_at = max(ingested_at) OVER (PARTITION BY feed, ticker) AS is_latest
FROM {{ticker_versions}}
WHERE ticker IS NOT NULL
GROUP BY feed, ticker, ingested_at
QUALIFY count(*) > 1
