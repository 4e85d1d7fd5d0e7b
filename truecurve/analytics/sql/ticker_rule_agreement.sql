SELECT
    category AS declared_category, rule_category, count(*) AS event_count,
    category = rule_category AS agrees,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS share_of_declared,
    count(*) / sum(count(*)) OVER (PARTITION BY rule_category) AS share_of_rule
FROM {{stg_events}} JOIN {{ticker_rules}} USING (event_ticker)
WHERE category IS NOT NULL
GROUP BY category, rule_category
