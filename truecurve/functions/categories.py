"""Rule-based fallback that infers a category from an event ticker."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Ticker substrings by category, in priority order: the first matching category is used.
TICKER_PATTERNS = {
    "Sports": ("NBA", "NFL", "NCAAFB", "MLB", "NHL", "SOCCER", "TENNIS"),
    "Crypto": ("BTC", "ETH", "SOL"),
    "Financials": ("WTI", "GOLD", "SP500", "USDJPY", "EURUSD"),
    "Economics": ("CPI", "GDP", "UNEMPLOYMENT"),
    "Politics": ("ELECTION", "PRES", "SENATE"),
    "Entertainment": ("SPOTIFY", "OSCAR", "EMMY", "SAG", "GRAMMY"),
}
OTHER = "Other"


def rule_category(ticker_col: str = "event_ticker") -> Column:
    """Return the first category whose patterns match ``ticker_col``, or ``Other`` if none does.

    Matching is case-sensitive and ignores word boundaries, so INFLATION is classified as Sports.
    """
    when_clauses = " ".join(
        f"WHEN contains({ticker_col}, '{pattern}') THEN '{category}'"
        for category, patterns in TICKER_PATTERNS.items()
        for pattern in patterns
    )
    return expr(f"CASE {when_clauses} ELSE '{OTHER}' END")
