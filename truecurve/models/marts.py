"""The three marts: scores per settled market, and summaries by category and by decile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    desc,
    isnotnull,
    month,
    stddev_samp,
    to_date,
    year,
)

from truecurve.functions import totals
from truecurve.functions.categories import rule_category
from truecurve.functions.scoring import (
    SCORE_INPUTS,
    has_outcome,
    implied_prob,
    is_scorable,
    is_settled,
    score_columns,
)
from truecurve.models.staging import read_staged
from truecurve.operators.joins import lookup
from truecurve.schemas import EVENTS, MARKETS
from truecurve.session import run_concurrently
from truecurve.sources.tables import KeyedTable
from truecurve.sources.warehouse import Warehouse

DETAILS = "mart_market_details"
CALIBRATION = "mart_calibration"
BUCKETS = "mart_calibration_buckets"
MARTS = (DETAILS, CALIBRATION, BUCKETS)

# Commit label for a per-market mart that excludes rows that failed data quality tests.
CHECKED_LABEL = "checked"

# Staged market columns required by the marts.
MART_INPUTS = (
    "event_ticker",
    "title",
    "status",
    "result",
    "last_price",
    "close_time",
    "volume",
)

DETAIL_TYPES = {
    "market_ticker": "string",
    "event_ticker": "string",
    "title": "string",
    "category": "string",
    "probability_bucket": "string",
    "predicted_prob": "double",
    "actual_outcome": "double",
    "brier_score": "double",
    "close_time": "timestamp_ntz",
    "volume": "decimal(20,0)",
    "close_date": "date",
    "close_year": "int",
    "close_month": "int",
    "close_day": "int",
}
DETAILS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DETAIL_TYPES.items()
)

_MEAN_FIELDS = (
    "avg_predicted_prob double, avg_actual_outcome double, avg_brier_score double"
)
SUMMARY_SCHEMAS = {
    CALIBRATION: (
        f"category string, total_markets bigint, {_MEAN_FIELDS}, stddev_brier_score double, "
        "earliest_market timestamp_ntz, latest_market timestamp_ntz, total_volume decimal(30,0)"
    ),
    BUCKETS: (
        f"category string, probability_bucket string, num_markets bigint, {_MEAN_FIELDS}, "
        "calibration_error double"
    ),
}


def with_category(markets: DataFrame, events: DataFrame) -> DataFrame:
    """Add each market's ``category``, ``category_source`` and ``has_event``.

    Uses the event's category, even if it is an empty string, and falls back to the ticker patterns
    only when it is null. The market's own category field is mostly blank and is never used.
    """
    event_categories = events.selectExpr("event_ticker", "struct(category) AS _event")
    category_columns = {
        "has_event": isnotnull("_event"),
        "category": coalesce("_event.category", rule_category()),
        "category_source": F.expr("if(_event.category IS NULL, 'rule', 'event')"),
    }
    return (
        lookup(markets, event_categories, ["event_ticker"])
        .withColumns(category_columns)
        .drop("_event")
    )


def score_markets(markets: DataFrame) -> DataFrame:
    """Filter to scorable markets and add the score columns.

    Apply this to staged markets rather than raw versions, so that reopened markets are excluded.
    """
    return markets.filter(is_scorable()).withColumns(score_columns())


def unresolved_markets(markets: DataFrame, events: DataFrame) -> DataFrame:
    """Return traded, unsettled markets with no outcome, adding category and ``predicted_prob``."""
    priced = markets.filter(~is_settled() & ~has_outcome() & (col("last_price") != 0))
    return with_category(priced, events).withColumn(
        "predicted_prob", implied_prob().cast("double")
    )


def market_details(
    markets: DataFrame, events: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one row per scored market, appending ``extra_columns`` from ``markets``."""
    close_date = to_date("close_time")
    date_columns = {
        "close_date": close_date,
        "close_year": year(close_date),
        "close_month": month(close_date),
        "close_day": dayofmonth(close_date),
    }
    scored = with_category(score_markets(markets), events)
    return scored.withColumns(date_columns).select(*DETAIL_TYPES, *extra_columns)


def category_calibration(details: DataFrame) -> DataFrame:
    """Aggregate by category: mean forecast, outcome and score, score stddev, period and volume."""
    extra_aggs = {
        "stddev_brier_score": totals.rounded_root(stddev_samp("brier_score")),
        "earliest_market": F.min("close_time"),
        "latest_market": F.max("close_time"),
        "total_volume": F.sum("volume"),
    }
    return (
        details.groupBy("category")
        .agg(
            *totals.score_totals(),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .select(
            "category",
            col("markets").alias("total_markets"),
            *totals.rounded_means(),
            *extra_aggs,
        )
    )


def bucket_totals(details: DataFrame) -> DataFrame:
    """Compute exact score totals per category and decile."""
    return details.groupBy("category", "probability_bucket").agg(*totals.score_totals())


def calibration_curve(details: DataFrame) -> DataFrame:
    """Compare the mean forecast with the observed rate of yes outcomes per category and decile."""
    return calibration_curve_from_totals(bucket_totals(details))


def calibration_curve_from_totals(totals_df: DataFrame) -> DataFrame:
    """Compute the calibration curve from score totals per category and decile."""
    return totals_df.select(
        "category",
        "probability_bucket",
        col("markets").alias("num_markets"),
        *totals.rounded_means(),
        totals.rounded_calibration_error().alias("calibration_error"),
    )


def details_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that stores the per-market mart."""
    return warehouse.keyed_table(DETAILS, MARKETS.key, DETAILS_SCHEMA)


def replace_marts(
    warehouse: Warehouse, markets: DataFrame, events: DataFrame, label: str = ""
) -> None:
    """Overwrite all three marts. The summaries read the stored details, so staging runs only once.

    Each summary is labelled with the number of the details commit it was aggregated from.
    """
    table = details_table(warehouse)
    details = table.replace(market_details(markets, events), label)
    source_commit = str(table.last().number)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(CALIBRATION).replace(
            category_calibration(details), source_commit
        ),
        lambda: warehouse.table(BUCKETS).replace(
            calibration_curve(details), source_commit
        ),
    )


def read_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored mart. Summary marts are sorted for display."""
    if name == DETAILS:
        return details_table(warehouse).read()
    sort_keys = {
        CALIBRATION: [desc("total_markets")],
        BUCKETS: ["category", "probability_bucket"],
    }
    return warehouse.table(name, SUMMARY_SCHEMAS[name]).read().orderBy(*sort_keys[name])


def read_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and score the markets in ``data_dir``, omitting categories to avoid reading events."""
    return score_markets(
        read_staged(spark, data_dir, MARKETS, [*SCORE_INPUTS, *columns])
    )


def read_categorized(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read all staged markets in ``data_dir`` with their categories and ``columns``."""
    markets = read_staged(spark, data_dir, MARKETS, ["event_ticker", *columns])
    return with_category(markets, read_staged(spark, data_dir, EVENTS, ["category"]))


def read_details(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Compute the per-market mart from ``data_dir``, appending the staged ``extra_columns``."""
    markets = read_staged(spark, data_dir, MARKETS, [*MART_INPUTS, *extra_columns])
    return market_details(
        markets, read_staged(spark, data_dir, EVENTS, ["category"]), extra_columns
    )


def market_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's category, its source, and the category derived from ticker patterns."""
    return read_categorized(spark, data_dir).select(
        "market_ticker",
        "event_ticker",
        "has_event",
        rule_category().alias("rule_category"),
        "category",
        "category_source",
    )


def mart_market_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the score of every settled market."""
    return details_table(Warehouse.scratch(spark)).replace(
        read_details(spark, data_dir)
    )


def mart_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return accuracy metrics per category, sorted by descending market count."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(CALIBRATION).replace(
        category_calibration(read_details(spark, data_dir))
    )
    return read_mart(warehouse, CALIBRATION)


def mart_calibration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the calibration curve of each category."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(BUCKETS).replace(calibration_curve(read_details(spark, data_dir)))
    return read_mart(warehouse, BUCKETS)
