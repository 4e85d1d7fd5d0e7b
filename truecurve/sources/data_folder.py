"""Readers for a data directory, where each input table is a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from truecurve.schemas import INPUT_SCHEMAS
from truecurve.session import TUNING_CONF, set_defaults
from truecurve.sources.paths import glob_paths


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return bool(glob_paths(spark, f"{data_dir}/{table}.parquet"))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    set_defaults(spark, TUNING_CONF)
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table, reading at most ``files_per_batch`` files per micro-batch."""
    set_defaults(spark, TUNING_CONF)
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
