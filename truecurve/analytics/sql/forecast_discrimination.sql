-- The AUC by way of the rank sum of the yes markets, with midranks for ties.
WITH markets AS (
    SELECT unnest([category, NULL]) AS category, p, y, least(greatest(p, 0.001), 0.999) AS q
    FROM {{scored_markets}}
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY category ORDER BY p) + (count(*) OVER (PARTITION BY category, p) - 1) / 2
        AS midrank
    FROM markets
)
SELECT
    category, count(*) AS markets,
    (sum(y * midrank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc,
    avg(-ln(if(y = 1, q, 1 - q))) AS log_loss,
    avg(CASE WHEN p = 0.5 THEN 0.5 WHEN (p > 0.5) = (y = 1) THEN 1 ELSE 0 END) AS hit_rate
FROM ranked
GROUP BY category
