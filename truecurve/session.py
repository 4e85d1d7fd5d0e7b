"""Spark session configuration and checkpoint storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from truecurve.sources.paths import get_fs_and_path

# Performance tuning only. These settings never affect results.
TUNING_CONF = {
    # JSON compresses about 10x and each task sorts its entire input, so keep input partitions
    # small enough to fit in per-core memory after decompression.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, such as one that casts every market column.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.compression.codec": "zstd",
}

_TEMPORARY_FOLDER: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_CHECKPOINT_DIR_LOCK = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings from ``conf`` or spark-submit override the defaults."""
    builder = SparkSession.builder.appName("truecurve").config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # One refresh generates more classes than the default 100-entry cache retains for reuse.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(conf or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, {"spark.sql.session.timeZone": "UTC", **TUNING_CONF})
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each of ``settings`` unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    Waits for all steps, then returns their results or raises the first exception in argument order.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A session on one machine gets a temporary folder if it names none. A cluster must name one.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="truecurve-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{_TEMPORARY_FOLDER.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Scope scratch paths to a new temporary directory that is deleted on exit.

    DataFrames created inside the block must be written or consumed before it exits.
    """
    temp_dir = new_scratch_path(spark, "temporary")
    token = _TEMPORARY_FOLDER.set(temp_dir)
    try:
        yield
    finally:
        _TEMPORARY_FOLDER.reset(token)
        fs, temp_path = get_fs_and_path(spark, temp_dir)
        fs.delete(temp_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that the result is computed once and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write ``rows`` to Parquet and read it back.

    This enables column pruning and gives the planner accurate size statistics for choosing a join
    strategy: only small results are broadcast, which avoids shuffling the other side.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
