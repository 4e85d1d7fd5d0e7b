SELECT
    close_year, close_month, count(*) AS markets,
    count(*) FILTER (actual_outcome = 1) AS yes_markets,
    sum(volume)::DECIMAL(30, 0) AS total_volume, count(*) - count(title) AS null_titles,
    coalesce(sum(length(title)), 0)::BIGINT AS title_chars
FROM {{mart_market_details}}
GROUP BY close_year, close_month
