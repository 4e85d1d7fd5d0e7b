"""Tokenization of titles and tickers to identify a market's topic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    trim,
    upper,
)


def distinct_words(text: Column | str) -> Column:
    """Extract the distinct lowercased words of two or more letters from ``text``, in any script."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"\p{L}[\p{L}\p{M}]+"), 0)
    )


def ticker_stem(ticker: Column | str) -> Column:
    """Extract the prefix shared by related series: ``HIGHTEMP`` for ``HIGHTEMP02-251215-875``."""
    series = substring_index(trim(upper(ticker)), "-", 1)
    return regexp_replace(series, r"(?<=\D)\d{1,2}[A-Z]?$", "")
