WITH ballots AS (
    SELECT DISTINCT ON (series_ticker)
        series_ticker, category, count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY series_ticker) AS voters
    FROM {{stg_events}} WHERE category <> ''
    GROUP BY series_ticker, category
    ORDER BY series_ticker, votes DESC, category
)
SELECT
    m.market_ticker, m.series_ticker, c.rule_category,
    coalesce(b.category, c.rule_category) AS proposed_category,
    coalesce(votes, 0) AS votes, coalesce(voters, 0)::BIGINT AS voters
FROM {{market_categories}} AS c
JOIN {{stg_markets}} AS m ON m.market_ticker IS NOT DISTINCT FROM c.market_ticker
LEFT JOIN ballots AS b ON b.series_ticker = m.series_ticker
WHERE category_source = 'rule'
