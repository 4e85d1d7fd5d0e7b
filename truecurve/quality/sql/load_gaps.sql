WITH days AS (
    SELECT feed, ingested_at::DATE AS day, count(*) AS loaded FROM {{ticker_versions}} GROUP BY ALL
),
calendar AS (
    SELECT feed, unnest(generate_series(min(day), DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY feed
),
missed AS (
    SELECT feed, day, day - row_number() OVER (PARTITION BY feed ORDER BY day)::INT AS island
    FROM calendar ANTI JOIN days USING (feed, day)
),
gaps AS (
    SELECT feed, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missed_days
    FROM missed GROUP BY feed, island
)
SELECT g.*, gap_end = DATE '2026-01-01' AS is_ongoing, if(is_ongoing, NULL, loaded) AS catch_up_rows
FROM gaps AS g
LEFT JOIN days AS d ON d.feed = g.feed AND d.day = g.gap_end + 1
