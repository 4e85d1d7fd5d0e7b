-- The rows of `tickers`, with their scored markets before and after the raw rows became `repaired`.
SELECT
    t.*, coalesce(b.scored, 0) AS scored_before, coalesce(a.scored, 0) AS scored_after,
    b.category AS category_before, a.category AS category_after
FROM tickers AS t
LEFT JOIN {{scored_by_ticker}} AS b ON b.feed = t.feed AND b.ticker IS NOT DISTINCT FROM t.ticker
LEFT JOIN (
    WITH raw_markets AS (SELECT * EXCLUDE (feed) FROM repaired WHERE feed = 'markets'),
    raw_events AS (SELECT * EXCLUDE (feed) FROM repaired WHERE feed = 'events')
    FROM {{scored_by_ticker}}
) AS a ON a.feed = t.feed AND a.ticker IS NOT DISTINCT FROM t.ticker
