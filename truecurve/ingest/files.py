"""Validation and atomic, exactly-once loading of landing files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, when, zeroifnull

from truecurve.functions.documents import is_blank, with_json_check
from truecurve.functions.times import format_iso_timestamp
from truecurve.operators.frames import union_all
from truecurve.operators.joins import lookup
from truecurve.schemas import FEED_NAMES, FEEDS
from truecurve.session import materialize, materialize_table
from truecurve.sources.inputs import read_input
from truecurve.sources.landing import (
    describe_files,
    list_landing_files,
    read_landing_area,
)
from truecurve.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MALFORMED_LINES = "malformed_lines"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind``: ``blank``, ``document`` (any single JSON value) or ``malformed``.

    A row with null ``line_text`` only records that its file exists, and gets a null ``kind``.
    """
    content = when(~is_blank(col("line_text")), col("line_text"))
    kind = (
        when(col("line_text").isNull(), None)
        .when(col("_content").isNull(), "blank")
        .when(col("_is_json"), "document")
        .otherwise("malformed")
    )
    checked_lines = with_json_check(
        lines.withColumn("_content", content), "_content", "_is_json"
    )
    return checked_lines.withColumn("kind", kind).drop("_content", "_is_json")


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def filter_unloaded_lines(lines: DataFrame, load_history: DataFrame) -> DataFrame:
    """Return the lines of files that are not in ``load_history``."""
    return lines.join(load_history.select("file_name"), "file_name", "left_anti")


def classify_files(classified_lines: DataFrame) -> DataFrame:
    """Count deduplicated lines by kind and classify each file as loadable, empty or rejected."""
    file_stats = classified_lines.groupBy("feed", "file_name").agg(
        count_if(_is_kind("document")).alias("documents"),
        count_if(_is_kind("blank")).alias("blank_lines"),
        count_if(_is_kind("malformed")).alias("malformed_lines"),
        F.min(when(_is_kind("malformed"), col("line_no"))).alias("first_bad_line"),
        F.min("landed_at").alias("landed_at"),
    )
    verdict = (
        when((col("malformed_lines") > 0) | ~col("feed").isin(FEED_NAMES), "rejected")
        .when(col("documents") == 0, "empty")
        .otherwise("loadable")
    )
    return file_stats.withColumn("verdict", verdict)


def check_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return a ``verdict`` for every landing file, and store the malformed lines for review."""
    malformed_text = when(_is_kind("malformed"), col("line_text"))
    classified_lines = materialize(
        classify_lines(lines).withColumn("line_text", malformed_text).distinct()
    )
    warehouse.table(MALFORMED_LINES).replace(
        classified_lines.filter(_is_kind("malformed")).drop("kind")
    )
    loaded_files = warehouse.load_history().select(
        "file_name", lit("already_loaded").alias("known")
    )
    return (
        lookup(classify_files(classified_lines), loaded_files.distinct(), ["file_name"])
        .withColumn("verdict", coalesce("known", "verdict"))
        .drop("known", "landed_at")
    )


def to_raw_rows(lines: DataFrame, destination: Column) -> DataFrame:
    """Convert lines to raw table rows. Each file is its own batch, named after its landing time."""
    return lines.select(
        destination.alias("destination"),
        col("landed_at").alias("ingested_at"),
        format_iso_timestamp(col("landed_at")).alias("batch_id"),
        col("line_text").alias("raw_json"),
        "file_name",
        "line_no",
    )


def to_load_history_rows(files: DataFrame) -> DataFrame:
    """Convert files and their ``landed_at`` timestamps to load history rows."""
    landed_at = col("landed_at")
    return files.select(
        "file_name",
        "feed",
        format_iso_timestamp(landed_at).alias("batch_id"),
        landed_at.alias("loaded_at"),
    )


def raw_table_name() -> Column:
    """Return the name of the target raw table for a row's ``feed``."""
    return concat(lit("raw_"), "feed")


def load_files(warehouse: Warehouse, lines: DataFrame) -> dict[str, int]:
    """Append the documents of every loadable file that has not been loaded yet.

    Returns the number of rows loaded per feed. All files are written in one atomic commit, so an
    interrupted run loads none of them and is safe to retry.
    """
    return _validate_and_load(warehouse, lines)[1]


def load_landing_area(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Load the pending files in ``landing_dir`` and return a ``verdict`` for every file in it."""
    spark = warehouse.spark
    history = warehouse.load_history()
    landing_files = describe_files(spark, list_landing_files(spark, landing_dir)).drop(
        "uri"
    )
    loaded_files = landing_files.join(history, "file_name", "left_semi")
    loaded_files = loaded_files.withColumn("verdict", lit("already_loaded"))
    verdicts, _ = _validate_and_load(
        warehouse, read_landing_area(spark, landing_dir, history)
    )
    return union_all([verdicts.drop("landed_at"), loaded_files])


def _validate_and_load(
    warehouse: Warehouse, lines: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    new_lines = filter_unloaded_lines(lines, warehouse.load_history()).distinct()
    pending_lines = materialize(classify_lines(new_lines))
    verdicts = materialize_table(classify_files(pending_lines))
    summary = verdicts.agg(
        count_if(col("verdict") == "rejected").alias("rejected"),
        *(_count_loadable_documents(feed).alias(feed) for feed in FEED_NAMES),
    ).first()
    if summary.rejected:
        logger.warning(
            "%d landed files are rejected; the file check lists them", summary.rejected
        )
    row_counts = {feed: summary[feed] for feed in FEED_NAMES}
    if any(row_counts.values()):
        loadable_files = verdicts.filter(col("verdict") == "loadable")
        join_keys = ["feed", "file_name"]
        documents = lookup(
            pending_lines.filter(_is_kind("document")),
            loadable_files,
            join_keys,
            "left_semi",
        )
        warehouse.append_load(
            to_raw_rows(documents, raw_table_name()),
            to_load_history_rows(loadable_files),
        )
    logger.info("loaded rows from landed files: %s", row_counts)
    return verdicts, row_counts


def _count_loadable_documents(feed: str) -> Column:
    is_loadable_for_feed = (col("verdict") == "loadable") & (col("feed") == feed)
    return zeroifnull(F.sum(when(is_loadable_for_feed, col("documents"))))


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing file as loadable, already loaded, empty or rejected."""
    lines = read_input(spark, data_dir, "landing_lines")
    return check_files(Warehouse.scratch(spark, data_dir), lines)


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending landing files to the raw tables and return the appended rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_files(warehouse, read_input(spark, data_dir, "landing_lines"))
    return union_all(
        warehouse.loaded(feed.raw_table).select(
            lit(feed.name).alias("feed"), "ingested_at", "batch_id", "raw_json"
        )
        for feed in FEEDS
    )
