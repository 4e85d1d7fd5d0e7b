SELECT
    json_array_length(doc, '$.legs')::INT AS legs, count(*) AS markets,
    avg(p) AS avg_predicted_prob, avg(y) AS avg_actual_outcome, avg(brier) AS avg_brier_score,
    sum(y) / sum(p) AS yes_payout_ratio
FROM {{scored_markets}} AS m
JOIN {{latest_market_documents}} AS d ON d.market_ticker IS NOT DISTINCT FROM m.market_ticker
WHERE p > 0 AND p < 1 AND json_array_length(doc, '$.legs') > 0
GROUP BY legs
