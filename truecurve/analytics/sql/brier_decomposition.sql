WITH markets AS (
    SELECT
        category, brier,
        avg(y) OVER (PARTITION BY category) AS base_rate,
        avg(y) OVER (PARTITION BY category, decile) AS bucket_rate,
        avg(p) OVER (PARTITION BY category, decile) AS bucket_prob
    FROM {{scored_markets}}
)
SELECT
    category, count(*) AS markets, avg(brier) AS brier,
    avg((bucket_prob - bucket_rate) ^ 2) AS reliability,
    avg((bucket_rate - base_rate) ^ 2) AS resolution,
    max(base_rate * (1 - base_rate)) AS uncertainty,
    1 - avg(brier) / nullif(uncertainty, 0) AS skill_score,
    avg(abs(bucket_prob - bucket_rate)) AS expected_calibration_error,
    max(abs(bucket_prob - bucket_rate)) AS max_calibration_error
FROM markets
GROUP BY category
