WITH markets AS (
    SELECT
        *, count(*) OVER earlier AS history,
        p + coalesce(sum(y - p) OVER earlier, 0) / (count(*) OVER earlier + 20) AS corrected
    FROM (SELECT *, date_trunc('month', close_time)::DATE AS month_start FROM {{scored_markets}})
    WHERE month_start IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY category, decile ORDER BY month_start
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    month_start, count(*) AS markets, count(*) FILTER (history > 0) AS markets_with_history,
    avg(brier) AS brier_before, avg((least(greatest(corrected, 0), 1) - y) ^ 2) AS brier_after
FROM markets
GROUP BY month_start
