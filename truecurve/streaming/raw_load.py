"""Streaming ingestion of landed lines. Invalid lines are quarantined without failing the file."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from truecurve.ingest.files import (
    classify_lines,
    to_load_history_rows,
    filter_unloaded_lines,
    raw_table_name,
    to_raw_rows,
)
from truecurve.operators.frames import union_all
from truecurve.schemas import FEED_NAMES
from truecurve.session import materialize
from truecurve.sources.inputs import stream_input
from truecurve.sources.warehouse import (
    DESTINATIONS,
    FILE_LOAD,
    QUARANTINE,
    STREAM_LOAD,
    Warehouse,
)
from truecurve.streaming import sinks

_LINE_KEY = ["file_name", "line_no"]


def append_new_lines(warehouse: Warehouse, lines: DataFrame, label: str = "") -> None:
    """Append lines that are not already stored to their feed's raw table or the quarantine table.

    Files already ingested by a file load are skipped, and later file loads skip streamed files.
    """
    loads = warehouse.loads.commits()
    loaded_files = warehouse.load_history(
        [load for load in loads if load.kind == FILE_LOAD]
    )
    pending_lines = filter_unloaded_lines(lines, loaded_files).distinct()
    incoming_lines = materialize(
        classify_lines(pending_lines).filter(col("kind") != "blank")
    )
    existing_lines = warehouse.streamed_lines(
        incoming_lines.select("file_name").distinct(), loads
    )
    new_lines = incoming_lines.join(existing_lines, _LINE_KEY, "left_anti")
    if new_lines.isEmpty():
        return
    is_document = (col("kind") == "document") & col("feed").isin(FEED_NAMES)
    destination = when(is_document, raw_table_name()).otherwise(QUARANTINE)
    files = new_lines.groupBy("feed", "file_name").agg(
        F.min("landed_at").alias("landed_at")
    )
    warehouse.append_load(
        to_raw_rows(new_lines, destination),
        to_load_history_rows(files),
        label,
        STREAM_LOAD,
    )


def start_raw_load(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that loads each line exactly once, even if it is redelivered or arrives late.

    Lines are deduplicated against stored data. Because lateness is unbounded, streaming
    deduplication would have to keep state for every line ever ingested.
    """
    return sinks.start(
        warehouse, "raw_load", lines, partial(append_new_lines, warehouse), every
    )


def read_routed_lines(warehouse: Warehouse) -> DataFrame:
    """Return every loaded or quarantined line with its destination table."""
    return union_all(
        warehouse.loaded(destination).select(
            "file_name",
            "line_no",
            lit(destination).alias("destination"),
            "ingested_at",
            col("raw_json").alias("line_text"),
        )
        for destination in DESTINATIONS
    )


def stream_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines into the raw tables and return each line with its destination."""
    warehouse = Warehouse.scratch(spark, data_dir)
    start_raw_load(
        warehouse, stream_input(spark, data_dir, "landing_lines")
    ).awaitTermination()
    return read_routed_lines(warehouse)
