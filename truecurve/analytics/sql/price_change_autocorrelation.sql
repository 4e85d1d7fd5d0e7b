WITH days AS (
    SELECT DISTINCT ON (market_ticker, ingested_at::DATE)
        market_ticker, ingested_at::DATE AS day, status, last_price
    FROM {{market_snapshots}}
    ORDER BY market_ticker, ingested_at::DATE, ingested_at DESC
),
prices AS (FROM days WHERE status = 'open' AND last_price IS NOT NULL),
pairs AS (
    SELECT a.market_ticker, b.last_price - a.last_price AS earlier,
        c.last_price - b.last_price AS later
    FROM prices AS a
    JOIN prices AS b ON b.market_ticker = a.market_ticker AND b.day = a.day + 1
    JOIN prices AS c ON c.market_ticker = a.market_ticker AND c.day = a.day + 2
)
SELECT
    category, count(*) AS pairs, count(DISTINCT market_ticker) AS markets,
    avg(abs(later)) AS avg_abs_change,
    CASE WHEN count(DISTINCT earlier) > 1
        AND count(DISTINCT later) > 1 THEN corr(earlier, later) END
        AS autocorrelation
FROM pairs JOIN {{market_categories}} USING (market_ticker)
GROUP BY category
