-- Every raw event row in typed columns.
WITH documents AS (
    SELECT *, {{standard_json}} AS doc FROM (SELECT *, raw_json AS text FROM raw_events)
),
fields AS (
    SELECT
        *,
        list_transform(
            json_extract(doc, ['mutually_exclusive', 'available_on_brokers']),
            lambda flag: CASE
                WHEN json_type(flag) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN flag::DOUBLE <> 0
                WHEN lower(flag ->> '$') IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(flag ->> '$') IN ('false', 'f', 'no', 'n', '0') THEN false
            END
        ) AS flags
    FROM documents
)
SELECT
    doc ->> 'event_ticker' AS event_ticker, doc ->> 'series_ticker' AS series_ticker,
    doc ->> 'category' AS category, doc ->> 'title' AS title, doc ->> 'sub_title' AS sub_title,
    flags[1] AS mutually_exclusive, flags[2] AS available_on_brokers,
    doc ->> 'strike_period' AS strike_period,
    doc ->> 'collateral_return_type' AS collateral_return_type,
    ingested_at, batch_id, raw_json
FROM fields
