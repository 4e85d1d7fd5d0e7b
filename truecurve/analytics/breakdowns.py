"""Breakdowns of the per-market mart by volume, time and series, and its largest forecast errors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    greatest,
    grouping_id,
    isnotnull,
    length,
    lit,
    make_dt_interval,
    unix_date,
    when,
)

from truecurve.functions import totals
from truecurve.functions.scoring import SCORE_COLUMNS, exact_error, score_sums
from truecurve.functions.times import month_start
from truecurve.models.marts import read_details
from truecurve.operators.joins import lookup
from truecurve.operators.versions import top_n_per_key
from truecurve.session import materialize
from truecurve.sources.warehouse import Warehouse

TRAILING_DAYS = 30
MIN_SERIES_MARKETS = 5
UPSETS_PER_CATEGORY = 20

# Inclusive lower bound of each lifetime tier, in days.
LIFETIME_TIERS = (0, 1, 7, 30, 90)


def by_volume_tier(details: DataFrame) -> DataFrame:
    """Compute unweighted and volume-weighted mean scores per category and volume tier.

    The tier is the volume's digit count, 0 for untraded markets, or -1 for null or negative volume.
    """
    volume = col("volume")
    tier = (
        when(volume > 0, length(volume.cast("string")))
        .when(volume == 0, 0)
        .otherwise(-1)
    )
    weight = when(volume > 0, volume.cast("double"))
    return details.groupBy("category", tier.alias("volume_tier")).agg(
        count("*").alias("markets"),
        *(avg(score).alias(f"avg_{score}") for score in SCORE_COLUMNS),
        *(
            (F.sum(weight * col(s)) / F.sum(weight)).alias(f"weighted_{s}")
            for s in SCORE_COLUMNS
        ),
    )


def by_lifetime(details: DataFrame) -> DataFrame:
    """Compute mean scores per category and lifetime tier (time from open to close).

    ``details`` must include ``open_time``. ``min_days`` is the tier's lower bound. It is null if
    either timestamp is missing or the close precedes the open.
    """
    lifetime = col("close_time") - col("open_time")
    tiers = (
        when(lifetime >= make_dt_interval(lit(days)), days) for days in LIFETIME_TIERS
    )
    return details.groupBy("category", greatest(*tiers).alias("min_days")).agg(
        count("*").alias("markets"),
        *(avg(score).alias(f"avg_{score}") for score in SCORE_COLUMNS),
    )


def by_closing_day(details: DataFrame) -> DataFrame:
    """Compute 30-day rolling and cumulative means per category, weighting markets equally.

    The windows run over daily aggregates, so their size depends on the date range, not data volume.
    """
    dated_markets = details.filter(isnotnull("close_date"))
    daily_totals = dated_markets.groupBy("category", "close_date").agg(*score_sums())
    cumulative_window = Window.partitionBy("category").orderBy(unix_date("close_date"))
    rolling_window = cumulative_window.rangeBetween(
        1 - TRAILING_DAYS, Window.currentRow
    )

    def average_over(score: str, window: WindowSpec) -> Column:
        return F.sum(score).over(window) / F.sum("markets").over(window)

    return daily_totals.select(
        "category",
        "close_date",
        "markets",
        F.sum("markets").over(rolling_window).alias("markets_30d"),
        *(
            average_over(score, rolling_window).alias(f"{score}_30d")
            for score in SCORE_COLUMNS
        ),
        average_over("brier_score", cumulative_window).alias("brier_score_to_date"),
    )


def cube_of(details: DataFrame) -> DataFrame:
    """Build a cube of mean scores and total volume over category, closing month and decile.

    ``rolled_up`` is the grouping ID (category = 4, month = 2, decile = 1), which distinguishes a
    subtotal from a null month. Rows are pre-aggregated at the finest grain, so the cube's eightfold
    expansion applies only to those aggregates.
    """
    dimensions = ["category", "month_start", "probability_bucket"]
    base_totals = (
        details.withColumn("month_start", month_start("close_date"))
        .groupBy(*dimensions)
        .agg(*score_sums(), F.sum("volume").alias("volume"))
    )
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("markets").alias("markets"),
        *(
            (F.sum(score) / F.sum("markets")).alias(f"avg_{score}")
            for score in SCORE_COLUMNS
        ),
        F.sum("volume").cast("decimal(30,0)").alias("total_volume"),
    )
    return cube.select(
        "rolled_up", *(column for column in cube.columns if column != "rolled_up")
    )


def rank_series(details: DataFrame, min_markets: int = MIN_SERIES_MARKETS) -> DataFrame:
    """Rank the series within each category by rounded Brier score.

    ``details`` must include ``series_ticker``. The ranking window runs over distinct rounded
    scores, of which there are at most 10,001 between 0 and 1 regardless of the number of series.
    """
    series = materialize(
        details.groupBy("category", "series_ticker").agg(*totals.score_totals())
    )
    score = totals.rounded_mean("brier_total")
    category_scores = (
        series.groupBy("category")
        .agg(*totals.merged_totals())
        .select("category", score.alias("category_brier_score"))
    )
    eligible = series.filter(
        isnotnull("series_ticker") & (col("markets") >= min_markets)
    ).select(
        "category",
        "series_ticker",
        "markets",
        score.alias("avg_brier_score"),
        totals.rounded_calibration_error().alias("calibration_error"),
    )
    rank_keys = ["category", "avg_brier_score"]
    running_count = F.sum("count").over(
        Window.partitionBy("category").orderBy("avg_brier_score")
    )
    rank = (running_count - col("count") + 1).cast("int").alias("series_rank")
    ranks = eligible.groupBy(*rank_keys).count().select(*rank_keys, rank)
    return lookup(lookup(eligible, category_scores, ["category"]), ranks, rank_keys)


def find_upsets(
    details: DataFrame, per_category: int = UPSETS_PER_CATEGORY
) -> DataFrame:
    """Return each category's top traded markets by absolute error, breaking ties by volume."""
    traded = details.filter((col("volume") > 0) & col("predicted_prob").between(0, 1))
    order_by = [
        F.abs(exact_error()).desc(),
        desc("volume"),
        asc_nulls_last("market_ticker"),
    ]
    upsets = top_n_per_key(traded, ["category"], order_by, per_category, "upset_rank")
    return upsets.select(
        "category", "upset_rank", "market_ticker", "title", *SCORE_COLUMNS, "volume"
    )


def calibration_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare calibration across trading volume tiers."""
    return by_volume_tier(read_details(spark, data_dir))


def calibration_by_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the calibration of final prices by how long markets were open."""
    return by_lifetime(read_details(spark, data_dir, "open_time"))


def rolling_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's rolling accuracy by close date."""
    return by_closing_day(read_details(spark, data_dir))


def calibration_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard's calibration cube, including all subtotals."""
    cube = cube_of(read_details(spark, data_dir))
    return Warehouse.scratch(spark).table("calibration_cube").replace(cube)


def series_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category's series by accuracy, alongside the category's overall score."""
    return rank_series(read_details(spark, data_dir, "series_ticker"))


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 traded markets with the largest forecast errors in each category."""
    return find_upsets(read_details(spark, data_dir))
