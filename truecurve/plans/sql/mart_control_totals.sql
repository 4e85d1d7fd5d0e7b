-- Per mart and category: its rows, the markets they stand for and the sum of their Brier scores.
SELECT 'mart_market_details' AS model, category, count(*) AS row_count, count(*) AS markets,
    sum(brier_score) AS brier_sum
FROM {{mart_market_details}} GROUP BY category
UNION ALL
SELECT 'mart_calibration', category, count(*), sum(total_markets)::BIGINT, sum(avg_brier_score)
FROM {{mart_calibration}} GROUP BY category
UNION ALL
SELECT 'mart_calibration_buckets', category, count(*), sum(num_markets)::BIGINT,
    sum(avg_brier_score)
FROM {{mart_calibration_buckets}} GROUP BY category
