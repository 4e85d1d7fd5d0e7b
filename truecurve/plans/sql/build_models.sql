SELECT 'stg_events' AS model, 'staging' AS layer, 'view' AS "materialized", count(*) AS row_count,
    NULL::BIGINT AS markets
FROM {{stg_events}}
UNION ALL
SELECT 'stg_markets', 'staging', 'view', count(*), count(*) FROM {{stg_markets}}
UNION ALL
SELECT 'mart_calibration', 'marts', 'table', count(DISTINCT category), count(*)
FROM {{scored_markets}}
UNION ALL
SELECT 'mart_calibration_buckets', 'marts', 'table', count(DISTINCT (category, decile)), count(*)
FROM {{scored_markets}}
UNION ALL
SELECT 'mart_market_details', 'marts', 'table', count(*), count(*) FROM {{scored_markets}}
