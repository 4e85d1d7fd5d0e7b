SELECT
    feed, landed_at AS ingested_at, strftime(landed_at, '%Y-%m-%dT%H:%M:%S.%f') AS batch_id,
    line_text AS raw_json
FROM {{landed_lines}}
JOIN {{landing_file_check}} USING (feed, file_name)
WHERE verdict = 'loadable' AND kind = 'document'
