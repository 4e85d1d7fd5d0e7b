"""Ticker cardinality estimates and heavy hitters for the raw market feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    spark_partition_id,
)

from truecurve.functions.times import month_start
from truecurve.models.staging import typed_versions
from truecurve.operators.frames import explode_records
from truecurve.schemas import MARKETS
from truecurve.session import materialize_table
from truecurve.sources.inputs import read_raw
from truecurve.sources.warehouse import Warehouse

# 2^15 registers give a standard error of 0.6% in 32 KB.
REGISTER_BITS = 15

# Merge each month's partial sketches in this many groups first to avoid a single-task bottleneck.
MERGE_GROUPS = 1024

DOMINANT_SHARE = 0.009

_SKETCH_COLUMNS = {"markets": "market_ticker", "events": "event_ticker"}


def build_monthly_sketches(raw_markets: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of market and event tickers per load month."""

    def build_sketch(ticker_column: str) -> Column:
        # HLL sketches ignore empty strings, so add a prefix to count them as tickers too.
        return hll_sketch_agg(concat(lit("#"), ticker_column), REGISTER_BITS)

    return (
        typed_versions(raw_markets, MARKETS, ["event_ticker"])
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(month_start("ingested_at").alias("load_month"), "merge_group")
        .agg(
            count("*").alias("documents"),
            *(build_sketch(t).alias(n) for n, t in _SKETCH_COLUMNS.items()),
        )
        .groupBy("load_month")
        .agg(
            F.sum("documents").alias("documents"),
            *(hll_union_agg(n).alias(n) for n in _SKETCH_COLUMNS),
        )
    )


def _estimate_aggregates() -> list[Column]:
    def estimate_cardinality(name: str) -> Column:
        # An unmerged sketch's estimate depends on insertion order.
        # Unioning it with itself makes the estimate depend only on the set of values.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(f"approx_{name}")

    return [
        F.sum("documents").alias("documents"),
        *map(estimate_cardinality, _SKETCH_COLUMNS),
    ]


def estimate_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct markets and events per month, plus a total row with null ``load_month``."""
    return sketches.rollup("load_month").agg(*_estimate_aggregates())


def estimate_range(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct markets and events over a range of months without reading the raw table."""
    return sketches.filter(col("load_month").between(first_month, last_month)).agg(
        *_estimate_aggregates()
    )


def count_tickers(raw_markets: DataFrame) -> DataFrame:
    """Count raw ``rows`` per event and per series, with partial aggregation before the shuffle."""
    key_columns = {"event": "event_ticker", "series": "series_ticker"}
    return (
        typed_versions(raw_markets, MARKETS, key_columns.values())
        .select(
            explode_records(
                {"key_type": key_type, "ticker": col(name)}
                for key_type, name in key_columns.items()
            )
        )
        .groupBy("key_type", "ticker")
        .agg(count("*").alias("rows"))
    )


def find_heavy_hitters(
    raw_markets: DataFrame, min_share: float = DOMINANT_SHARE
) -> DataFrame:
    """Return the events and series with at least ``min_share`` of raw rows. Counts are exact."""
    counts = materialize_table(count_tickers(raw_markets))
    total_rows = counts.filter(col("key_type") == "series").agg(F.sum("rows")).scalar()
    return (
        counts.withColumn("total_rows", total_rows)
        .filter(isnotnull("ticker") & (col("rows") >= min_share * col("total_rows")))
        .withColumnRenamed("rows", "approx_rows")
    )


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct market and event counts."""
    sketches = build_monthly_sketches(read_raw(spark, data_dir, MARKETS))
    return estimate_by_month(
        Warehouse.scratch(spark).table("ticker_sketches").replace(sketches)
    )


def dominant_events_and_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events and series with about 1% or more of rows, which can skew unweighted scores."""
    return find_heavy_hitters(read_raw(spark, data_dir, MARKETS))
