-- The raw event table once the waiting files are loaded.
SELECT ingested_at, batch_id, raw_json FROM raw_events
UNION ALL
SELECT ingested_at, batch_id, raw_json FROM {{load_raw_tables}} WHERE feed = 'events'
