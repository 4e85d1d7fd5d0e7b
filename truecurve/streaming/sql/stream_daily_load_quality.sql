SELECT
    ingested_at::DATE AS load_date, count(*) AS documents,
    count(*) - count(market_ticker) AS null_tickers,
    count(*) - count(event_ticker) AS null_event_tickers,
    count(*) - count(close_time) AS null_close_times, count(*) - count(last_price) AS null_prices,
    count(*) - count(*) FILTER (status IN ('open', 'closed', 'settled', 'determined', 'finalized'))
        AS bad_statuses
FROM {{market_versions}}
GROUP BY load_date
