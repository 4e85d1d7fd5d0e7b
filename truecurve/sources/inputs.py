"""Readers for a job's input tables. ``data_dir`` is a data directory or a warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from truecurve.schemas import Feed
from truecurve.sources import data_folder
from truecurve.sources.warehouse import Warehouse


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table. For a warehouse, this includes everything loaded into it."""
    if warehouse := Warehouse.find(spark, data_dir):
        return warehouse.current(table)
    return data_folder.read_table(spark, data_dir, table)


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw table, which has one row per document per load."""
    return read_input(spark, data_dir, feed.raw_table)


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from a data directory. Warehouses are not supported."""
    if Warehouse.find(spark, data_dir):
        raise ValueError(
            f"a stream follows a data folder, but {data_dir} is a warehouse"
        )
    return data_folder.stream_table(spark, data_dir, table, files_per_batch)
