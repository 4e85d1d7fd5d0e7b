SELECT
    file_name, line_no,
    if(kind = 'document' AND feed IN ('events', 'markets'), 'raw_' || feed, 'quarantine')
        AS destination,
    landed_at AS ingested_at, line_text
FROM {{landed_lines}}
WHERE kind <> 'blank' AND file_name NOT IN (SELECT file_name FROM load_history)
