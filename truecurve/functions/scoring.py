"""Expressions that identify scorable markets and compute their scores.

Prices are exact decimals, and the scores are derived from them as decimals too. The marts publish
doubles, from which :func:`exact_prob` and :func:`exact_error` recover the decimals without loss.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnull, least, lit, when

from truecurve.schemas import CENTS, RESULTS, SETTLED_STATUSES

BUCKET_LABELS = tuple(f"{lower:02d}-{lower + 10}%" for lower in range(0, 100, 10))

# The staged market columns that determine whether and how a market is scored.
SCORE_INPUTS = ("status", "result", "last_price")

# The scored market columns that are averaged in reports.
SCORE_COLUMNS = ("predicted_prob", "actual_outcome", "brier_score")

_IS_SETTLED = f"coalesce(status IN {SETTLED_STATUSES}, false)"
_HAS_OUTCOME = f"coalesce(result IN {RESULTS}, false)"
_IMPLIED_PROB = "CAST(last_price * 0.01 AS decimal(10,6))"
_OUTCOME = "CAST(CASE result WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS decimal(1,0))"
_PREDICTION_ERROR = f"({_IMPLIED_PROB} - {_OUTCOME})"
_DECILE = "int(greatest(0, least(last_price * 0.1, 9)))"

EXACT_PROB = "CAST(predicted_prob AS decimal(10,6))"
EXACT_ERROR = f"(CAST(actual_outcome AS decimal(1,0)) - {EXACT_PROB})"


def is_settled() -> Column:
    """Check whether ``status`` is a settled status. Never null."""
    return expr(_IS_SETTLED)


def has_outcome() -> Column:
    """Check whether ``result`` is yes or no. Never null."""
    return expr(_HAS_OUTCOME)


def is_scorable() -> Column:
    """Check whether a market is settled and has an outcome and a price. Never null."""
    return expr(f"{_IS_SETTLED} AND {_HAS_OUTCOME} AND last_price IS NOT NULL")


def has_valid_quotes() -> Column:
    """Check whether the yes quotes are in range, not crossed and not 0/100 (empty order book)."""
    return expr(
        "0 <= yes_bid AND yes_ask BETWEEN yes_bid AND 100 AND yes_ask - yes_bid < 100"
    )


def implied_prob() -> Column:
    """Return the exact, unclamped probability implied by ``last_price``."""
    return expr(_IMPLIED_PROB)


def implied_brier() -> Column:
    """Return the exact Brier score of ``last_price``, or null unless ``result`` is yes or no."""
    return expr(f"{_PREDICTION_ERROR} * {_PREDICTION_ERROR}")


def score_columns() -> dict[str, Column]:
    """Return a scorable market's published scores. Out-of-range prices use the nearest decile."""
    return {
        "probability_bucket": expr(f"array{BUCKET_LABELS}[{_DECILE}]"),
        "predicted_prob": expr(f"double({_IMPLIED_PROB})"),
        "actual_outcome": expr(f"double({_OUTCOME})"),
        "brier_score": expr(f"double({_PREDICTION_ERROR} * {_PREDICTION_ERROR})"),
    }


def score_sums() -> list[Column]:
    """Return aggregates for the ``markets`` count and the sum of each of ``SCORE_COLUMNS``."""
    return [
        count("*").alias("markets"),
        *(F.sum(score).alias(score) for score in SCORE_COLUMNS),
    ]


def standalone_market_key() -> Column:
    """Return a key that, with ``event_ticker``, puts each eventless market in its own group."""
    return when(isnull("event_ticker"), col("market_ticker"))


def exact_prob() -> Column:
    """Convert ``predicted_prob`` back to its exact decimal value."""
    return expr(EXACT_PROB)


def exact_price() -> Column:
    """Convert ``predicted_prob`` back to the original price in cents."""
    return expr(f"CAST({EXACT_PROB} * 100 AS {CENTS})")


def exact_error() -> Column:
    """Return ``actual_outcome`` minus ``predicted_prob`` as a decimal."""
    return expr(EXACT_ERROR)


def is_uncertain() -> Column:
    """Check whether ``predicted_prob`` is strictly between 0 and 1."""
    return expr("predicted_prob > 0 AND predicted_prob < 1")


def squared(value: Column) -> Column:
    """Square ``value`` by multiplication, since ``pow`` would convert a decimal to a double."""
    return value * value


def clamp(value: Column, lower: float = 0.0, upper: float = 1.0) -> Column:
    """Clamp a non-null value to the range from ``lower`` to ``upper``."""
    return greatest(lit(lower), least(value, lit(upper)))
