-- Dropping all versions of a failing ticker removes its staged row and lets no older one stand in.
WITH errors AS (FROM {{staging_test_failures}} WHERE severity = 'error'),
sound_markets AS (
    SELECT ingested_at, batch_id, raw_json FROM {{market_versions}}
    ANTI JOIN errors ON model = 'stg_markets' AND ticker IS NOT DISTINCT FROM market_ticker
),
sound_events AS (
    SELECT ingested_at, batch_id, raw_json FROM {{event_versions}}
    ANTI JOIN errors ON model = 'stg_events' AND ticker IS NOT DISTINCT FROM event_ticker
)
FROM (
    WITH raw_markets AS (FROM sound_markets), raw_events AS (FROM sound_events)
    FROM {{mart_calibration}}
)
