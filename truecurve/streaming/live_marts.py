"""Streaming updates to the marts from both raw feeds.

A new version can retract an older version's contribution to a bucket, which a streaming aggregation
cannot express. Each micro-batch therefore runs the incremental refresh, whose stored tables hold
the state. The refresh diffs before it writes, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from truecurve.models import marts
from truecurve.models.incremental import apply_new_versions
from truecurve.operators.frames import union_all
from truecurve.schemas import FEEDS
from truecurve.sources.inputs import stream_input
from truecurve.sources.warehouse import Warehouse
from truecurve.streaming import sinks


def start_live_marts(
    warehouse: Warehouse,
    raw_events: DataFrame,
    raw_markets: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of the two raw streams to the three marts in ``warehouse``."""
    streams = zip(FEEDS, (raw_events, raw_markets))
    combined_df = union_all(
        stream.withColumn("feed", lit(feed.name)) for feed, stream in streams
    )

    def refresh_marts(batch_df: DataFrame, _label: str) -> None:
        new_rows = (
            batch_df.filter(col("feed") == feed.name).drop("feed") for feed in FEEDS
        )
        apply_new_versions(warehouse, *new_rows)

    return sinks.start(warehouse, "live_marts", combined_df, refresh_marts, every)


def stream_calibration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both raw tables to completion and return the calibration buckets."""
    warehouse = Warehouse.scratch(spark)
    streams = (stream_input(spark, data_dir, feed.raw_table) for feed in FEEDS)
    start_live_marts(warehouse, *streams).awaitTermination()
    return marts.read_mart(warehouse, marts.BUCKETS)
