WITH all_markets AS {{markets_after_load}}, all_events AS {{events_after_load}}
SELECT 'built' AS phase, * FROM {{mart_control_totals}}
UNION ALL
SELECT 'refreshed', * FROM (
    WITH raw_markets AS (FROM all_markets), raw_events AS (FROM all_events)
    FROM {{mart_control_totals}}
)
