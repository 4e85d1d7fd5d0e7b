"""Skew-tolerant many-to-one joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

# Maximum number of keys to push down as an IN filter, which lets a scan skip most of its files.
FEW_KEYS = 500


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that has at most one row per key.

    No join hint is used: Spark broadcasts the dimension if it is small and shuffles otherwise.
    Adaptive query execution then splits a skewed partition across tasks, but only if each side of
    the join reads its own shuffle. A dimension that comes directly from an aggregation is already
    partitioned by the join key, so plain equality would add no shuffle and leave the hot key in
    one task. Null-safe equality partitions by a different expression and keeps the join splittable.
    """
    if not nulls_match:
        dimension = dimension.dropna(subset=list(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``other``, which has one row per key. Null keys match."""
    return lookup(rows, other.select(*keys), keys, "left_semi", nulls_match=True)


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that :func:`null_safe_semi_join` excludes."""
    return lookup(rows, other.select(*keys), keys, "left_anti", nulls_match=True)


def key_filter(other: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for stored tables that is equivalent to :func:`null_safe_semi_join`.

    A small key set is pushed down to the file scan instead of being joined.
    """
    key_values = [row[0] for row in other.select(key).take(FEW_KEYS + 1)]
    if len(key_values) > FEW_KEYS:
        return lambda rows: null_safe_semi_join(rows, other, [key])
    matches_key = col(key).isin({*key_values} - {None})
    return lambda rows: rows.filter(
        matches_key | isnull(key) if None in key_values else matches_key
    )
