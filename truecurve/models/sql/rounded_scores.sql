-- Means per category, per decile in it and per series in it, rounded in whole-number arithmetic.
WITH sums AS (
    SELECT
        category, probability_bucket, series_ticker,
        ['bucket', 'series', 'category'][grouping(probability_bucket, series_ticker)] AS level,
        count(*) AS markets,
        [sum(price) * 1000000, sum(y) * 1000000000000, sum(miss * miss), sum(miss) * 1000000]
            AS totals
    FROM {{scored_markets}}
    GROUP BY GROUPING SETS ((category), (category, probability_bucket), (category, series_ticker))
)
SELECT
    * EXCLUDE (totals, means), means[1] AS avg_predicted_prob, means[2] AS avg_actual_outcome,
    means[3] AS avg_brier_score, means[4] AS calibration_error
FROM (
    SELECT *, list_transform(
        totals, lambda s: sign(s) * ((2 * abs(s) + markets * 100000000) // (markets * 200000000)) / 1e4
    ) AS means
    FROM sums
)
