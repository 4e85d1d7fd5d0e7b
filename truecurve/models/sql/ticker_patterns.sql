-- The ticker fragments by category, in the order in which they are tried.
SELECT unnest(patterns) AS pattern, 10 * rank + generate_subscripts(patterns, 1) AS place,
    rule_category
FROM (VALUES
    (1, 'Sports', ['NBA', 'NFL', 'NCAAFB', 'MLB', 'NHL', 'SOCCER', 'TENNIS']),
    (2, 'Crypto', ['BTC', 'ETH', 'SOL']),
    (3, 'Financials', ['WTI', 'GOLD', 'SP500', 'USDJPY', 'EURUSD']),
    (4, 'Economics', ['CPI', 'GDP', 'UNEMPLOYMENT']),
    (5, 'Politics', ['ELECTION', 'PRES', 'SENATE']),
    (6, 'Entertainment', ['SPOTIFY', 'OSCAR', 'EMMY', 'SAG', 'GRAMMY'])
) AS rules (rank, rule_category, patterns)
