SELECT
    grouping(category, month_start, probability_bucket)::INT AS rolled_up,
    category, month_start, probability_bucket, count(*) AS markets,
    avg(p) AS avg_predicted_prob, avg(y) AS avg_actual_outcome, avg(brier) AS avg_brier_score,
    sum(volume)::DECIMAL(30, 0) AS total_volume
FROM (SELECT *, date_trunc('month', close_time)::DATE AS month_start FROM {{scored_markets}})
GROUP BY CUBE (category, month_start, probability_bucket)
HAVING count(*) > 0
