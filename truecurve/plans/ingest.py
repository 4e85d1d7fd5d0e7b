"""Incremental ingestion: extract, land, load, and only then advance the watermarks.

Each step is idempotent: it commits under a label derived from the run's ``clock`` and is skipped if
that label exists. To resume a run interrupted at any step, rerun it with the same ``clock``.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from truecurve.functions.times import timestamp_ntz_literal
from truecurve.ingest.files import raw_table_name
from truecurve.ingest.pages import extract_closed_documents, land_documents
from truecurve.ingest.state import SUCCESS, apply_updates, read_state, state_table
from truecurve.operators.frames import frame_from_records, alias_columns
from truecurve.operators.joins import lookup
from truecurve.schemas import FEED_NAMES, FEEDS, SNAPSHOT_CLOCK
from truecurve.session import run_concurrently
from truecurve.sources.folders import Commit
from truecurve.sources.inputs import read_input
from truecurve.sources.landing import (
    describe_files,
    list_landing_files,
    read_ordered_lines,
)
from truecurve.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def extract_pages(warehouse: Warehouse, pages: DataFrame, clock: datetime) -> Commit:
    """Land the documents closed since the watermarks, unless already landed for this ``clock``."""
    label = f"run-{clock:%Y%m%dT%H%M%S.%f}"
    if existing_commit := warehouse.extracts.find(label):
        return existing_commit
    return land_documents(
        warehouse, extract_closed_documents(pages, read_state(warehouse)), label
    )


def ingest_pages(
    warehouse: Warehouse, pages: DataFrame, clock: datetime
) -> dict[str, int]:
    """Ingest the documents closed since the watermarks and return the loaded row count per feed.

    Capture ``clock`` before fetching the pages. It becomes the new watermark of every feed that
    loaded rows, and a later timestamp would skip markets that closed during the fetch.
    """
    extract = extract_pages(warehouse, pages, clock)
    load = warehouse.loads.find(extract.label) or _load_extract(
        warehouse, extract, clock
    )
    loaded_counts = (
        _count_rows(warehouse, load) if load else dict.fromkeys(FEED_NAMES, 0)
    )
    if load and not state_table(warehouse).find(load.label):
        _advance_watermarks(warehouse, loaded_counts, clock, load.label)
    logger.info("loaded rows from API pages: %s", loaded_counts)
    return loaded_counts


def _count_rows(warehouse: Warehouse, load: Commit) -> dict[str, int]:
    """Count rows per feed from the stored file footers, so a restarted run gets the same counts."""
    load_range = range(load.number, load.number + 1)
    count_tasks = (warehouse.loaded(feed.raw_table, load_range).count for feed in FEEDS)
    return dict(zip(FEED_NAMES, run_concurrently(warehouse.spark, *count_tasks)))


def _load_extract(
    warehouse: Warehouse, extract: Commit, clock: datetime
) -> Commit | None:
    spark = warehouse.spark
    uris = list_landing_files(spark, extract.path)
    if not uris:
        return None
    batch_id = lit(clock.isoformat()).alias("batch_id")
    loaded_at = timestamp_ntz_literal(clock)
    # Prefix with the feed, because a task that writes both feeds gives both files the same name.
    unique_name = concat_ws("/", "feed", "file_name").alias("file_name")
    raw_df = read_ordered_lines(spark, uris).select(
        raw_table_name().alias("destination"),
        loaded_at.alias("ingested_at"),
        batch_id,
        col("line_text").alias("raw_json"),
        "fetch_order",
        unique_name,
    )
    files_df = describe_files(spark, uris).select(
        unique_name, "feed", batch_id, loaded_at.alias("loaded_at")
    )
    return warehouse.append_load(raw_df, files_df, extract.label)


def _advance_watermarks(
    warehouse: Warehouse, loaded_counts: dict[str, int], clock: datetime, label: str
) -> None:
    records = (
        {"feed": feed, "records_processed": count}
        for feed, count in loaded_counts.items()
        if count
    )
    run_ts = timestamp_ntz_literal(clock)
    state_fields = {
        "update_id": 0,
        "called_at": run_ts,
        "last_processed_ts": run_ts,
        "status": SUCCESS,
    }
    updates = frame_from_records(warehouse.spark, records).select(
        "*", *alias_columns(state_fields)
    )
    state_table(warehouse).replace(apply_updates(read_state(warehouse), updates), label)


def ingest_report(warehouse: Warehouse, loaded_counts: dict[str, int]) -> DataFrame:
    """Report each feed's loaded row count, raw table row count and stored state."""
    records = (
        {
            "feed": feed.name,
            "loaded": lit(loaded_counts[feed.name]).cast("bigint"),
            "raw_rows": warehouse.raw(feed).agg(F.count("*")).scalar(),
        }
        for feed in FEEDS
    )
    return lookup(
        frame_from_records(warehouse.spark, records), read_state(warehouse), ["feed"]
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Ingest the saved pages into the existing raw tables and report on both feeds."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loaded_counts = ingest_pages(
        warehouse, read_input(spark, data_dir, "api_pages"), clock
    )
    return ingest_report(warehouse, loaded_counts)
