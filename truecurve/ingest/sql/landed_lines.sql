-- The distinct landed lines, each blank, a document or malformed.
SELECT DISTINCT
    *,
    CASE
        WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
        WHEN {{standard_json}} IS NOT NULL THEN 'document'
        ELSE 'malformed'
    END AS kind
FROM (SELECT *, line_text AS text FROM landing_lines)
