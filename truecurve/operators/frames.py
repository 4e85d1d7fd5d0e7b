"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_sql(schema: str) -> str:
    """Build a SQL query that returns the columns of ``schema`` and no rows."""
    fields = StructType.fromDDL(schema).fields
    null_columns = (
        f"CAST(null AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return f"SELECT {', '.join(null_columns)} LIMIT 0"


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(empty_sql(schema))


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record of columns or literals."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))


def frame_from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals or scalar subqueries, without a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records))
