WITH lives AS (
    SELECT
        market_ticker,
        list(verdict ORDER BY ingested_at) AS states,
        list(verdict ORDER BY ingested_at) FILTER (verdict IS NOT NULL) AS verdicts,
        min(ingested_at) FILTER (verdict IS NOT NULL) AS first_verdict_at
    FROM (
        SELECT *, CASE
            WHEN status IN ('determined', 'settled', 'finalized')
                AND result IN ('yes', 'no') THEN result
        END AS verdict
        FROM {{market_snapshots}}
    )
    GROUP BY market_ticker
)
SELECT
    market_ticker, verdicts[1] AS first_result, first_verdict_at, verdicts[-1] AS last_result,
    len([i FOR i IN range(1, len(verdicts)) IF verdicts[i] <> verdicts[i + 1]]) AS reversals,
    len([i FOR i IN range(1, len(states)) IF states[i] IS NOT NULL AND states[i + 1] IS NULL])
        AS withdrawals,
    states[-1] IS NOT NULL AS still_settled
FROM lives
WHERE reversals > 0 OR withdrawals > 0
