WITH markets AS (
    SELECT *, avg(y - p) OVER (PARTITION BY category) AS mean_error, row_number() OVER () AS id
    FROM {{scored_markets}} WHERE p > 0 AND p < 1
),
clusters AS (
    SELECT category, sum(y - p - mean_error) AS s
    FROM markets GROUP BY category, event_ticker, if(event_ticker IS NULL, id, 0)
)
SELECT
    category, n AS markets, g AS clusters, bias,
    sqrt(g / nullif(g - 1, 0) * squares) / n AS bias_std_error, spiegelhalter_z
FROM (SELECT category, count(*) AS g, sum(s * s) AS squares FROM clusters GROUP BY category)
JOIN (
    SELECT
        category, count(*) AS n, avg(y - p) AS bias,
        sum((y - p) * (1 - 2 * p)) / nullif(sqrt(sum((1 - 2 * p) ^ 2 * p * (1 - p))), 0)
            AS spiegelhalter_z
    FROM markets GROUP BY category
) USING (category)
