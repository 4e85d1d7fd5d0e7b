SELECT DISTINCT ON (category, close_date)
    category, close_date, count(*) OVER (PARTITION BY category, close_date) AS markets,
    count(*) OVER recent AS markets_30d,
    avg(predicted_prob) OVER recent AS predicted_prob_30d,
    avg(actual_outcome) OVER recent AS actual_outcome_30d,
    avg(brier_score) OVER recent AS brier_score_30d,
    avg(brier_score) OVER (PARTITION BY category ORDER BY close_date) AS brier_score_to_date
FROM {{mart_market_details}}
WHERE close_date IS NOT NULL
WINDOW recent AS (PARTITION BY category ORDER BY close_date RANGE INTERVAL 29 DAYS PRECEDING)
