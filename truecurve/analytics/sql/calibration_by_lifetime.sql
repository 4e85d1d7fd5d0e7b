SELECT
    category,
    list_max(
        list_filter([0, 1, 7, 30, 90], lambda days: open_time + to_days(days) <= close_time)
    ) AS min_days,
    count(*) AS markets,
    avg(p) AS avg_predicted_prob, avg(y) AS avg_actual_outcome, avg(brier) AS avg_brier_score
FROM {{scored_markets}}
GROUP BY category, min_days
