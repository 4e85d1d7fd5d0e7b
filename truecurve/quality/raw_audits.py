"""Audits of the raw tables, covering API payloads and load integrity."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline_outer,
    isnotnull,
    lead,
    lit,
    posexplode_outer,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from truecurve.functions.documents import DOCUMENT, digest, json_type, with_document
from truecurve.models.staging import (
    parse_versions,
    ticker_versions,
    unconvertible_values,
)
from truecurve.operators.frames import explode_records, union_all
from truecurve.operators.joins import lookup
from truecurve.schemas import FEED_NAMES, FEEDS, SNAPSHOT_CLOCK, TEXT, Feed
from truecurve.session import materialize
from truecurve.sources.inputs import read_input, read_raw


def _first_last_seen_aggs() -> list[Column]:
    return [
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    ]


def _audit_all_feeds(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return union_all(
        audit(read_raw(spark, data_dir, feed), feed).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed in FEEDS
    )


def _read_ticker_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_versions(*(read_raw(spark, data_dir, feed) for feed in FEEDS))


def find_cast_failures(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return values in any version that would fail a strict build, with counts and time ranges."""
    typed_columns = [column for column, dtype in feed.columns.items() if dtype != TEXT]
    # Use inline_outer: with inline, Catalyst adds a filter that casts every value a second time.
    failures = (
        parse_versions(raw, feed, typed_columns)
        .withColumn("checks", unconvertible_values(feed, typed_columns))
        .select(col(feed.key).alias("ticker"), "ingested_at", inline_outer("checks"))
        .filter(isnotnull("field_name"))
    )
    return failures.groupBy("field_name", "bad_value").agg(
        count("*").alias("occurrences"),
        count_distinct("ticker").alias("tickers"),
        *_first_last_seen_aggs(),
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Profile each top-level field and JSON type, with the share of JSON objects containing it."""
    fields = col(DOCUMENT).try_cast("map<string, variant>")
    entries = posexplode_outer("fields").alias("place", "field_name", "value")
    # An empty object still yields one row with a null field, so counting each object's first row
    # counts all objects.
    profile = materialize(
        with_document(raw, "raw_json", "variant")
        .withColumn("fields", fields)
        .withColumn("is_object", isnotnull("fields"))
        .select("ingested_at", "is_object", entries)
        .groupBy("field_name", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("documents"),
            count_if(col("is_object") & (zeroifnull("place") == 0)).alias("objects"),
            *_first_last_seen_aggs(),
        )
    )
    share = try_divide("documents", profile.agg(F.sum("objects")).scalar())
    return profile.filter(col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "documents",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def find_same_load_conflicts(versions: DataFrame) -> DataFrame:
    """Return tickers with multiple rows at one ``ingested_at``, which time alone cannot order."""
    ticker_keys = ["feed", "ticker"]
    load_counts = materialize(
        versions.filter(col("ticker").isNotNull())
        .groupBy(*ticker_keys, "ingested_at")
        .agg(
            count("*").alias("copies"),
            count_distinct(digest(col("raw_json"))).alias("distinct_documents"),
        )
    )
    latest_loads = load_counts.groupBy(*ticker_keys).agg(
        F.max("ingested_at").alias("latest")
    )
    flags = {
        "is_conflict": col("distinct_documents") > 1,
        "is_latest": col("ingested_at") == col("latest"),
    }
    duplicates = load_counts.filter(col("copies") > 1)
    return (
        lookup(duplicates, latest_loads, ticker_keys).withColumns(flags).drop("latest")
    )


def audit_batches(versions: DataFrame, load_history: DataFrame) -> DataFrame:
    """Count each batch's rows and new and current tickers, and reconcile with the load history."""
    batch_keys = ["feed", "batch_id"]
    ticker_stats = materialize(
        versions.groupBy(*batch_keys, "ticker").agg(
            count("*").alias("raw_rows"),
            count_distinct(digest(col("raw_json"))).alias("distinct_documents"),
            *_first_last_seen_aggs(),
        )
    )
    row_counts = ticker_stats.select(
        *batch_keys,
        "raw_rows",
        "distinct_documents",
        isnotnull("ticker").cast("int").alias("tickers"),
    )
    increments = [
        {"batch_id": col("first.batch_id"), "new_tickers": 1, "current_tickers": 0},
        {"batch_id": col("last.batch_id"), "new_tickers": 0, "current_tickers": 1},
    ]
    ticker_counts = (
        ticker_stats.filter(col("ticker").isNotNull())
        .groupBy("feed", "ticker")
        .agg(
            F.min(struct(col("first_seen").alias("at"), "batch_id")).alias("first"),
            F.max(struct(col("last_seen").alias("at"), "batch_id")).alias("last"),
        )
        .select("feed", explode_records(increments))
    )
    logged_files = load_history.filter(col("feed").isin(FEED_NAMES))
    file_counts = logged_files.select(*batch_keys, lit(1).alias("files"))
    count_columns = [
        "raw_rows",
        "distinct_documents",
        "tickers",
        "new_tickers",
        "current_tickers",
        "files",
    ]
    finding = (
        when(col("files") == 0, "unlogged")
        .when(col("raw_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    return (
        union_all([row_counts, ticker_counts, file_counts])
        .groupBy(*batch_keys)
        .agg(*(zeroifnull(F.sum(column)).alias(column) for column in count_columns))
        .withColumn("finding", finding)
    )


def find_load_gaps(loads: DataFrame, report_date: date) -> DataFrame:
    """Return the date ranges, up to ``report_date``, in which a feed ingested no rows."""
    as_of_date = lit(report_date)
    daily_counts = (
        loads.groupBy("feed", to_date("ingested_at").alias("day"))
        .agg(count("*").alias("rows"))
        .filter(col("day") <= as_of_date)
    )
    feed_window = Window.partitionBy("feed").orderBy("day")
    gap_end = coalesce(date_sub(lead("day").over(feed_window), 1), as_of_date)
    gaps = daily_counts.select(
        "feed",
        date_add("day", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        datediff(gap_end, "day").alias("missed_days"),
        (gap_end == as_of_date).alias("is_ongoing"),
        lead("rows").over(feed_window).alias("catch_up_rows"),
    )
    return gaps.filter(col("missed_days") > 0)


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values in either feed that cannot be cast to their column's type."""
    return _audit_all_feeds(spark, data_dir, find_cast_failures)


def schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's fields and types over time to detect new fields and type changes."""
    return _audit_all_feeds(spark, data_dir, lambda raw, _: profile_fields(raw))


def same_load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tickers duplicated within a load and whether their documents differ."""
    return find_same_load_conflicts(_read_ticker_versions(spark, data_dir))


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch in the raw tables with the load history."""
    load_history = read_input(spark, data_dir, "load_history")
    return audit_batches(_read_ticker_versions(spark, data_dir), load_history)


def load_gaps(
    spark: SparkSession, data_dir: str, report_date: date = SNAPSHOT_CLOCK.date()
) -> DataFrame:
    """Report each feed's ingestion gaps and the number of rows loaded the day after each gap."""
    loads = _audit_all_feeds(spark, data_dir, lambda raw, _: raw.select("ingested_at"))
    return find_load_gaps(loads, report_date)
