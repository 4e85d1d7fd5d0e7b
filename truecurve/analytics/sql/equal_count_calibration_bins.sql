WITH markets AS (SELECT p, y FROM {{scored_markets}}),
edges AS (
    SELECT bin_no::INT AS bin_no, prices[(bin_no * len(prices) + 9) // 10] AS upper_prob
    FROM (SELECT list(p ORDER BY p) AS prices, unnest(range(1, 11)) AS bin_no FROM markets)
    WHERE prices IS NOT NULL
),
binned AS (
    SELECT p, y, (SELECT min(bin_no) FROM edges WHERE upper_prob >= p) AS bin_no FROM markets
)
SELECT bin_no, upper_prob, count(p) AS markets, avg(p) AS avg_predicted_prob,
    avg(y) AS avg_actual_outcome
FROM edges LEFT JOIN binned USING (bin_no)
GROUP BY bin_no, upper_prob
