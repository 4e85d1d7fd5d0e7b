WITH scores AS {{rounded_scores}}
SELECT
    s.category, s.series_ticker, s.markets, s.avg_brier_score, s.calibration_error,
    c.avg_brier_score AS category_brier_score,
    rank() OVER (PARTITION BY s.category ORDER BY s.avg_brier_score)::INT AS series_rank
FROM scores AS s
JOIN scores AS c ON c.category = s.category AND c.level = 'category'
WHERE s.series_ticker IS NOT NULL AND s.markets >= 5
