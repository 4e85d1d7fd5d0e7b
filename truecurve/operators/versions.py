"""Deduplication to the latest row per key.

Both the window and the aggregation approach reduce each key to one row map-side before the shuffle,
so a key with a third of all rows costs no more than any other. Null keys form one group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, struct


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with all its columns."""
    descending_order = [desc(column) for column in order_by]
    return top_n_per_key(df, keys, descending_order, 1, "_recency").drop("_recency")


def latest_with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from each key's latest row, plus ``aggregates`` over all its rows.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    latest = F.max(struct(*dict.fromkeys([*order_by, *columns])))
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_last"), *agg_columns)
        .select(*keys, *(f"_last.{column}" for column in columns), *aggregates)
    )
