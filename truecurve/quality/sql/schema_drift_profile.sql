WITH objects AS (
    SELECT feed, ingested_at, raw_json, count(*) OVER (PARTITION BY feed) AS all_objects
    FROM (SELECT *, raw_json AS text FROM {{ticker_versions}})
    WHERE json_type({{standard_json}}) = 'OBJECT'
),
fields AS (
    SELECT
        feed, ingested_at, all_objects, unnest(json_keys(raw_json)) AS field_name,
        unnest(json_type(raw_json, '$.*')) AS kind
    FROM objects
)
SELECT
    feed, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS documents, count(*) / max(all_objects) AS share,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM fields
GROUP BY ALL
