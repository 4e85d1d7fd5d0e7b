"""Exact score totals and the rounded means that the marts derive from them.

Prices are mostly whole cents, so a mean often falls exactly on a rounding tie such as 0.74125.
With sums of doubles, it would round up or down depending on row order. Decimal totals are
deterministic, and they can be rolled up from smaller groups to larger ones.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from truecurve.functions.scoring import EXACT_ERROR, EXACT_PROB

DECIMAL_PLACES = 4
TOTAL_TYPES = {
    "markets": "bigint",
    "yes_markets": "bigint",
    "prob_total": "decimal(28,6)",
    "brier_total": "decimal(35,12)",
}

_ROUNDING_UNIT = Decimal(1).scaleb(-DECIMAL_PLACES)


def _cast_totals(totals: dict[str, str]) -> list[Column]:
    return [
        expr(f"CAST({totals[name]} AS {dtype}) AS {name}")
        for name, dtype in TOTAL_TYPES.items()
    ]


def score_totals() -> list[Column]:
    """Return aggregates that compute the ``TOTAL_TYPES`` columns from scored markets."""
    return _cast_totals(
        {
            "markets": "count(*)",
            "yes_markets": "count_if(actual_outcome = 1)",
            "prob_total": f"sum({EXACT_PROB})",
            "brier_total": f"sum({EXACT_ERROR} * {EXACT_ERROR})",
        }
    )


def merged_totals() -> list[Column]:
    """Return aggregates that roll up rows of totals."""
    return _cast_totals({name: f"sum({name})" for name in TOTAL_TYPES})


def mean_per_market(total_expr: str) -> Column:
    """Return the unrounded per-market mean of a SQL expression over a row of totals."""
    return expr(f"double({total_expr}) / markets")


def rounded_mean(total_expr: str) -> Column:
    """Like :func:`mean_per_market`, but rounded once from the exact value, half away from zero."""
    scaled_mean = f"(abs({total_expr}) + markets * {_ROUNDING_UNIT / 2}) DIV (markets * {_ROUNDING_UNIT})"
    return expr(f"if({total_expr} < 0, -1, 1) * ({scaled_mean}) / {10**DECIMAL_PLACES}")


def rounded_means() -> list[Column]:
    """Compute the three rounded means common to all calibration tables from a row of totals."""
    return [
        rounded_mean("prob_total").alias("avg_predicted_prob"),
        rounded_mean("yes_markets").alias("avg_actual_outcome"),
        rounded_mean("brier_total").alias("avg_brier_score"),
    ]


def rounded_calibration_error() -> Column:
    """Compute mean outcome minus mean probability from totals. Positive if yes was underpriced."""
    return rounded_mean("yes_markets - prob_total")


def rounded_root(value: Column) -> Column:
    """Round a double-precision square root half away from zero.

    Floating-point noise beyond 12 decimal places is removed first, so exact ties round correctly.
    """
    return F.round(value.cast("decimal(30,12)"), DECIMAL_PLACES).cast("double")
