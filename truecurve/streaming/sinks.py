"""Exactly-once streaming sinks for warehouse tables.

Each stream's checkpoint is stored in the warehouse alongside its tables. After a crash, Spark
replays the in-flight micro-batch; writes are idempotent because each batch label is committed
only once. These streams do not use watermarks, because late rows must never be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from truecurve.session import set_defaults, temporary_results
from truecurve.sources.folders import CommitLog
from truecurve.sources.tables import KeyedTable
from truecurve.sources.warehouse import Warehouse

# State grows with the number of tickers, so keep it on disk (RocksDB) with changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], object]


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each batch's new or updated rows and label.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query runs until stopped.
    Otherwise, it processes all available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(warehouse.spark):
            batch_handler(batch_df, f"{name}-{batch_id}")

    set_defaults(stream_df.sparkSession, _STATE_STORE_CONF)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def make_idempotent_handler(
    commit_log: CommitLog, write_batch: BatchHandler
) -> BatchHandler:
    """Return a handler that calls ``write_batch`` unless the batch is already in ``commit_log``."""

    def handle_batch(batch_df: DataFrame, label: str) -> None:
        if commit_log.find(label):
            # The batch must still be evaluated so that Spark updates the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    return handle_batch


def start_upsert_stream(
    warehouse: Warehouse,
    table: KeyedTable,
    stream_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation into ``table``."""
    table_name = table.path.rsplit("/", 1)[-1]
    return start(
        warehouse,
        table_name,
        stream_df,
        make_idempotent_handler(table, table.upsert),
        every,
    )
