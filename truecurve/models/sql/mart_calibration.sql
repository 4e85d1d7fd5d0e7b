SELECT
    category, markets AS total_markets, avg_predicted_prob, avg_actual_outcome, avg_brier_score,
    stddev_brier_score, earliest_market, latest_market, total_volume
FROM {{rounded_scores}}
JOIN (
    SELECT
        category,
        round(stddev_samp(brier)::DECIMAL(30, 12), 4)::DOUBLE AS stddev_brier_score,
        min(close_time) AS earliest_market, max(close_time) AS latest_market,
        sum(volume)::DECIMAL(30, 0) AS total_volume
    FROM {{scored_markets}}
    GROUP BY category
) USING (category)
WHERE level = 'category'
ORDER BY total_markets DESC
