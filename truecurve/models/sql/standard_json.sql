-- The outer query's column "text" if it is standard JSON. DuckDB also takes trailing commas and NaN.
SELECT text
WHERE json_valid(text)
    AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
