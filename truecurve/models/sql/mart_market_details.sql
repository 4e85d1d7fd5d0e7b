SELECT
    market_ticker, event_ticker, title, category, probability_bucket,
    p AS predicted_prob, y::DOUBLE AS actual_outcome, brier AS brier_score, close_time, volume,
    close_time::DATE AS close_date, year(close_time)::INT AS close_year,
    month(close_time)::INT AS close_month, day(close_time)::INT AS close_day
FROM {{scored_markets}}
