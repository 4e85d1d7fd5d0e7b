"""Quantiles and bins, computed without sorting a whole category in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from truecurve.analytics.accuracy import aggregate_by_price
from truecurve.functions.scoring import is_scorable, is_settled
from truecurve.models.marts import read_details, read_scores, with_category
from truecurve.models.staging import VERSION_ORDER, read_staged, typed_versions
from truecurve.operators.ordered import OrderedGroups, group_total, total_before
from truecurve.operators.versions import latest_with_aggregates
from truecurve.schemas import EVENTS, MARKETS
from truecurve.sources.inputs import read_raw

PERCENTILES = (25, 50, 75, 90, 99)
RANK_ACCURACY = 10_000
BINS = 10


def _add_cumulative_counts(
    counts: DataFrame, group_col: str, order_col: str
) -> DataFrame:
    """Add per-group market counts: ``below`` (at lower ``order_col`` values) and ``total``."""
    markets = col("markets")
    ordered = OrderedGroups.of(counts, [group_col], [order_col])
    return ordered.looking(below=total_before(markets), total=group_total(markets)).rows


def brier_quantiles(
    details: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate each category's Brier score percentiles to a relative rank error of 1/10,000."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        details.groupBy("category")
        .agg(
            count("*").alias("markets"),
            percentile_approx("brier_score", fractions, RANK_ACCURACY).alias("scores"),
        )
        .select(
            "category", "markets", posexplode("scores").alias("place", "brier_score")
        )
        .select(
            "category",
            get(lit(list(percentiles)), col("place")).alias("percentile_no"),
            "markets",
            "brier_score",
        )
    )


def equal_count_bins(scores: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Compute the calibration curve over roughly equal-frequency bins with exact quantile edges.

    Tied prices are never split across bins, so a frequent price can leave the following bins empty.
    Empty bins repeat the previous edge.
    """
    price_levels = _add_cumulative_counts(
        aggregate_by_price(scores, lit("all").alias("scope")), "scope", "predicted_prob"
    )

    def get_bin_number(preceding_count: Column) -> Column:
        return call_function("div", preceding_count * num_bins, col("total")) + 1

    # A price is the upper edge of every bin whose quantile boundary it covers, but its markets
    # count only towards its first bin.
    first_bin = get_bin_number(col("below"))
    last_bin = greatest(first_bin, get_bin_number(col("below") + col("markets")) - 1)
    is_first_bin = col("bin_no") == first_bin

    def sum_if_first_bin(value: Column) -> Column:
        return F.sum(when(is_first_bin, value))

    market_count = sum_if_first_bin(col("markets"))
    prob_total = sum_if_first_bin(col("markets") * col("predicted_prob"))
    return (
        price_levels.withColumn("bin_no", explode(sequence(first_bin, last_bin)))
        .groupBy(col("bin_no").cast("int").alias("bin_no"))
        .agg(
            F.max("predicted_prob").alias("upper_prob"),
            zeroifnull(market_count).alias("markets"),
            (prob_total / market_count).alias("avg_predicted_prob"),
            (sum_if_first_bin(col("yes_markets")) / market_count).alias(
                "avg_actual_outcome"
            ),
        )
    )


def measure_settlement_lag(raw_markets: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize, per category, the hours from market close to the first load showing it settled.

    Markets that closed before the initial load are excluded, since their lag reflects the backfill.
    The median and 90th percentile are exact observed values, without interpolation.
    """
    columns = ["event_ticker", "status", "result", "last_price", "close_time"]
    versions = typed_versions(raw_markets, MARKETS, columns).filter(
        isnotnull(MARKETS.key)
    )
    settled_at = F.min(when(is_settled(), col("ingested_at")))
    markets = latest_with_aggregates(
        versions, [MARKETS.key], VERSION_ORDER, columns, settled_at=settled_at
    )
    first_ingested_at = raw_markets.agg(F.min("ingested_at")).scalar()
    eligible_markets = markets.filter(
        is_scorable() & (col("close_time") >= first_ingested_at)
    )
    lag_seconds = (col("settled_at") - col("close_time")).cast("decimal(20,6)")
    lag_counts = (
        with_category(eligible_markets, events)
        .groupBy("category", (lag_seconds.cast("double") / 3600).alias("hours"))
        .agg(count("*").alias("markets"))
    )

    def lag_at_decile(decile: int) -> Column:
        return F.max(when(col("below") * 10 < col("total") * decile, col("hours")))

    return (
        _add_cumulative_counts(lag_counts, "category", "hours")
        .groupBy("category")
        .agg(
            F.sum("markets").alias("markets"),
            (F.sum(col("hours") * col("markets")) / F.sum("markets")).alias(
                "avg_hours"
            ),
            lag_at_decile(5).alias("median_hours"),
            lag_at_decile(9).alias("p90_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def approx_brier_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's Brier score quantiles, showing the upper tail that the mean hides."""
    return brier_quantiles(read_details(spark, data_dir))


def equal_count_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall calibration curve in ten roughly equal-frequency bins."""
    return equal_count_bins(read_scores(spark, data_dir))


def settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between a market's close and the ingestion of its settlement."""
    events = read_staged(spark, data_dir, EVENTS, ["category"])
    return measure_settlement_lag(read_raw(spark, data_dir, MARKETS), events)
