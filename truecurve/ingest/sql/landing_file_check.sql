SELECT
    feed, file_name,
    count(*) FILTER (kind = 'document') AS documents,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'malformed') AS malformed_lines,
    min(line_no) FILTER (kind = 'malformed') AS first_bad_line,
    CASE
        WHEN file_name IN (SELECT file_name FROM load_history) THEN 'already_loaded'
        WHEN bool_or(kind = 'malformed') OR feed NOT IN ('events', 'markets') THEN 'rejected'
        WHEN bool_and(kind = 'blank') THEN 'empty'
        ELSE 'loadable'
    END AS verdict
FROM {{landed_lines}}
GROUP BY feed, file_name
