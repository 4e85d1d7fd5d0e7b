WITH versions AS (
    SELECT
        *,
        first(batch_id) OVER life AS first_batch, last(batch_id) OVER life AS last_batch
    FROM {{ticker_versions}}
    WINDOW life AS (
        PARTITION BY feed, ticker ORDER BY ingested_at, batch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
),
logged AS (
    SELECT feed, batch_id, count(*) AS listed FROM load_history
    WHERE feed IN ('events', 'markets') GROUP BY feed, batch_id
)
SELECT
    feed, batch_id, count(raw_json) AS raw_rows, count(DISTINCT raw_json) AS distinct_documents,
    count(DISTINCT ticker) AS tickers,
    count(DISTINCT ticker) FILTER (first_batch = batch_id) AS new_tickers,
    count(DISTINCT ticker) FILTER (last_batch = batch_id) AS current_tickers,
    coalesce(max(listed), 0) AS files,
    CASE WHEN files = 0 THEN 'unlogged' WHEN raw_rows = 0 THEN 'no_rows' ELSE 'ok' END AS finding
FROM versions FULL JOIN logged USING (feed, batch_id)
GROUP BY feed, batch_id
