"""Ingestion state: each feed's watermark, last run and cumulative record count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, when

from truecurve.operators.frames import union_all
from truecurve.operators.joins import lookup
from truecurve.operators.versions import latest_with_aggregates
from truecurve.schemas import INPUT_SCHEMAS
from truecurve.session import materialize
from truecurve.sources.inputs import read_input
from truecurve.sources.tables import Table
from truecurve.sources.warehouse import Warehouse

SUCCESS = "SUCCESS"

_STATE_TABLE_NAME = "ingestion_metadata"
_APPLIED_SCHEMA = "update_id bigint, feed string"


def state_table(warehouse: Warehouse) -> Table:
    """Return the state table. The inherited state applies until the table is first written."""
    return warehouse.table(_STATE_TABLE_NAME, INPUT_SCHEMAS[_STATE_TABLE_NAME])


def read_state(warehouse: Warehouse) -> DataFrame:
    """Read the current state, one row per feed."""
    return warehouse.current(_STATE_TABLE_NAME)


def apply_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``state``, ordered by ``called_at`` and ``update_id``.

    Each update overwrites the watermark and status and increments the count, so only a feed's
    latest update and the sum of its counts matter. A null count makes the total permanently null.
    A new feed starts at 0.
    """
    succeeded_at = when(col("status") == SUCCESS, col("called_at"))
    # An existing state row has a null called_at, so it sorts before all updates for its feed.
    combined = union_all(
        [state, updates.withColumn("last_successful_run", succeeded_at)]
    )
    record_count = col("records_processed")
    return latest_with_aggregates(
        combined,
        ["feed"],
        ["called_at", "update_id"],
        ["last_processed_ts", "last_successful_run", "status"],
        records_processed=when(bool_and(record_count.isNotNull()), F.sum(record_count)),
    ).select(*state.columns)


def applied_updates(warehouse: Warehouse) -> DataFrame:
    """Return the ``update_id`` and ``feed`` of the queued updates already applied to the state."""
    return state_table(warehouse).notes("applied", _APPLIED_SCHEMA)


def apply_queued_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Apply the ``updates`` that have not been applied yet.

    Their IDs are stored in the same commit as the new state, so retries are idempotent.
    """
    pending = materialize(
        updates.join(applied_updates(warehouse), "update_id", "left_anti")
    )
    if not pending.isEmpty():
        state = apply_updates(read_state(warehouse), pending)
        state_table(warehouse).replace(
            state, applied=pending.select("update_id", "feed")
        )


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the queued run results and return the ingestion state with per-feed update counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    apply_queued_updates(warehouse, read_input(spark, data_dir, "metadata_updates"))
    counts = (
        applied_updates(warehouse)
        .groupBy("feed")
        .agg(count("*").alias("updates_applied"))
    )
    return lookup(read_state(warehouse), counts, ["feed"]).fillna(
        {"updates_applied": 0}
    )
