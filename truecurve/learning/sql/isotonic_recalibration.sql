-- The closed form: the greatest, over starts at or below a price, of the least mean from that start
-- to an end at or above the price.
WITH levels AS (
    SELECT
        category, last_price, count(*) AS n, sum(y) AS yes,
        sum(count(*)) OVER rising AS n_so_far, sum(sum(y)) OVER rising AS yes_so_far
    FROM {{scored_markets}} GROUP BY category, last_price
    WINDOW rising AS (PARTITION BY category ORDER BY last_price)
),
stretches AS (
    SELECT
        e.category, e.last_price, e.n, e.yes,
        min((e.yes_so_far - s.yes_so_far + s.yes) / (e.n_so_far - s.n_so_far + s.n))
            OVER (PARTITION BY s.category, s.last_price ORDER BY e.last_price DESC) AS least_mean
    FROM levels AS s JOIN levels AS e ON e.category = s.category AND e.last_price >= s.last_price
)
SELECT category, last_price, n AS markets, yes / n AS yes_rate, max(least_mean) AS fitted_prob
FROM stretches
GROUP BY category, last_price, n, yes
