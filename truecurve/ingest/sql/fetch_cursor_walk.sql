WITH RECURSIVE pages AS (
    SELECT DISTINCT ON (fetch_id, request_cursor) * FROM {{opened_pages}}
    ORDER BY fetch_id, request_cursor, fetched_at DESC, page_id DESC
),
asked (fetch_id, wanted) AS (
    SELECT DISTINCT fetch_id, NULL::VARCHAR FROM pages
    UNION
    SELECT a.fetch_id, p.next_cursor
    FROM asked AS a
    JOIN pages AS p ON p.fetch_id = a.fetch_id AND p.request_cursor IS NOT DISTINCT FROM a.wanted
    WHERE NOT p.is_bad AND p.next_cursor IS NOT NULL
)
SELECT
    a.fetch_id,
    CASE
        WHEN bool_or(p.is_bad) THEN 'failed'
        WHEN count(p.page_id) < count(*) THEN 'broken'
        WHEN bool_or(p.next_cursor IS NULL) THEN 'complete'
        ELSE 'loop'
    END AS outcome,
    count(p.page_id) AS pages_visited,
    (SELECT count(*) FROM pages WHERE pages.fetch_id = a.fetch_id) - count(p.page_id)
        AS pages_unreached,
    coalesce(sum(len(p.elements)), 0)::BIGINT AS documents,
    max(a.wanted) FILTER (p.is_bad OR p.page_id IS NULL) AS resume_cursor
FROM asked AS a
LEFT JOIN pages AS p ON p.fetch_id = a.fetch_id AND p.request_cursor IS NOT DISTINCT FROM a.wanted
GROUP BY a.fetch_id
