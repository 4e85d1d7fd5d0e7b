"""Skew-tolerant ordered window functions.

``Window.partitionBy(key)`` sends all rows of a key to one task, which is cheapest for an ordinary
group but stalls the job on a hot key. :class:`OrderedGroups` therefore counts the rows first. It
range-partitions hot groups into evenly sized slices, evaluates the window within each slice, and
adjusts the result using a summary with one row per group and slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    collect_list,
    count,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from truecurve.operators.frames import alias_columns, union_all
from truecurve.operators.joins import lookup, null_safe_semi_join, null_safe_anti_join
from truecurve.session import materialize_table

# Session config key and default for the row count above which a group is considered hot.
HOT_GROUP_SETTING = "spark.truecurve.hotGroupRows"
HOT_GROUP_ROWS = 100_000

_POSITION = "_position"
_SLICE = "_slice"
_CUT = "_cut"
_SLICES_PER_LIMIT = 4
_SPLITTERS = 64


@dataclass(frozen=True)
class SliceableWindowFunction:
    """A window function that can be evaluated slice by slice.

    ``summarize`` aggregates a slice to one value. ``over`` is the window function, applied both to
    the rows of a slice and to the summaries of a group, and ``combine`` merges the two results.
    """

    value: Column
    summarize: Callable[[Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]

    def within(self, window: WindowSpec, cross_slice: Column) -> Column:
        """Evaluate within one slice and combine with the group's ``cross_slice`` result."""
        return self.combine(self.over(self.value, window), cross_slice)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_non_null(value: Column) -> SliceableWindowFunction:
    """Get the last non-null ``value`` among the group's preceding rows."""
    return SliceableWindowFunction(
        value,
        summarize=lambda col: max_by(col, when(col.isNotNull(), F.col(_POSITION))),
        over=lambda col, window: last(col, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def next_value(value: Column) -> SliceableWindowFunction:
    """Get ``value`` from the group's next row. ``value`` must not be null."""
    return SliceableWindowFunction(
        value,
        summarize=lambda col: min_by(col, _POSITION),
        over=lambda col, window: lead(col).over(window),
        combine=coalesce,
    )


def total_before(value: Column) -> SliceableWindowFunction:
    """Sum ``value`` over the group's preceding rows. The first row gets 0."""
    return SliceableWindowFunction(
        value,
        summarize=F.sum,
        over=lambda col, window: F.sum(col).over(_preceding_frame(window)),
        combine=lambda in_slice, cross_slice: zeroifnull(in_slice)
        + zeroifnull(cross_slice),
    )


def running_total(value: Column) -> SliceableWindowFunction:
    """Sum ``value`` over the group's rows up to and including the current row."""
    preceding_sum = total_before(value)
    return replace(
        preceding_sum,
        combine=lambda *totals: preceding_sum.combine(*totals) + zeroifnull(value),
    )


def group_total(value: Column) -> SliceableWindowFunction:
    """Sum ``value`` over the whole group."""
    return SliceableWindowFunction(
        value,
        summarize=F.sum,
        over=lambda col, window: F.sum(col).over(_unbounded_frame(window)),
        combine=lambda in_slice, cross_slice: coalesce(cross_slice, in_slice),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups. ``ordinary`` groups stay whole and ``hot`` groups are sliced."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        wide: str | None = None,
    ) -> Self:
        """Group ``df`` by ``keys`` and sort each group by ``order_by``.

        Ties get an arbitrary but fixed order so that duplicate rows can be split across slices.
        Spark collects a sample of ``order_by`` to range-partition hot groups. A ``wide`` column,
        such as a document, sorts after ``order_by`` and is excluded from that sample.
        """
        conf = df.sparkSession.conf
        position = monotonically_increasing_id()
        threshold = int(conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))
        sort_columns = (*order_by, wide, _POSITION) if wide else (*order_by, _POSITION)
        df = materialize_table(df.withColumn(_POSITION, position))
        hot_keys = df.groupBy(*keys).count().filter(F.col("count") > threshold)
        hot_row_count = hot_keys.agg(F.sum("count")).first()[0]
        if not hot_row_count:
            return cls(tuple(keys), sort_columns, df)

        hot_keys = materialize_table(hot_keys)
        hot_df = null_safe_semi_join(df, hot_keys, keys)
        if wide:
            hot_df = _split_oversized_ties(hot_df, [*keys, *order_by], wide, threshold)
        max_slices = int(conf.get("spark.sql.shuffle.partitions"))
        num_slices = min(
            max_slices, _SLICES_PER_LIMIT * hot_row_count // max(1, threshold)
        )
        # Range boundaries are sampled, so materialize to give every reader the same slices.
        sliced_df = materialize_table(
            hot_df.repartitionByRange(
                num_slices, *keys, *order_by, _CUT if wide else _POSITION
            )
            .sortWithinPartitions(*keys, *sort_columns)
            .withColumns({_SLICE: spark_partition_id(), _POSITION: position})
            .drop(_CUT)
        )
        return cls(
            tuple(keys),
            sort_columns,
            null_safe_anti_join(df, hot_keys, keys),
            sliced_df,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups."""
        return union_all(self._parts).drop(_POSITION, _SLICE)

    @property
    def _parts(self) -> list[DataFrame]:
        return [self.ordinary] if self.hot is None else [self.ordinary, self.hot]

    def summarize(self, *extra_keys: str, **aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` by the group keys and ``extra_keys``.

        Ordinary groups reuse the window's partitioning, which avoids another shuffle.
        """
        columns = alias_columns(aggregates)
        return union_all(
            df.groupBy(*self.keys, *extra_keys).agg(*columns) for df in self._parts
        )

    def looking(self, **window_funcs: SliceableWindowFunction) -> Self:
        """Add one column per window function."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {
            name: func.within(window, lit(None)) for name, func in window_funcs.items()
        }
        hot_df = (
            None
            if self.hot is None
            else _evaluate_across_slices(self.hot, self.keys, window_funcs)
        )
        return replace(self, ordinary=self.ordinary.withColumns(columns), hot=hot_df)

    def numbering_runs(
        self, value: Column, output_col: str, **window_funcs: SliceableWindowFunction
    ) -> Self:
        """Number each group's runs of consecutive rows with equal ``value``, starting at 1.

        The comparison is null-safe. Any ``window_funcs`` are evaluated in the first of two passes.
        """
        state = struct(value.alias("value"))
        # The column holds the previous row's state until the second pass writes the run number.
        is_run_start = (~state.eqNullSafe(F.col(output_col))).cast("bigint")
        with_previous = self.looking(
            **{output_col: previous_non_null(state)}, **window_funcs
        )
        return with_previous.looking(**{output_col: running_total(is_run_start)})


def _split_oversized_ties(
    df: DataFrame, tie_columns: Sequence[str], wide: str, threshold: int
) -> DataFrame:
    """Add a compact sort key that splits oversized groups of ties into buckets ordered by ``wide``.

    A few dozen rows of each group are sampled as splitters, and a row's bucket is the number of
    splitters that sort before it. Buckets that are still too large are split again.
    """
    df = df.withColumn(_CUT, array().cast("array<int>"))
    tie_keys = [*tie_columns, _CUT]
    sort_key = struct(wide, _POSITION)
    while True:
        tie_counts = df.groupBy(*tie_keys).agg(count("*").alias("_rows"))
        oversized = materialize_table(
            tie_counts.filter(F.col("_rows") > max(1, threshold))
        )
        if oversized.isEmpty():
            return df
        splitters = (
            lookup(df, oversized, tie_keys, "inner", nulls_match=True)
            .filter(pmod(xxhash64(_POSITION, _CUT), "_rows") < _SPLITTERS)
            .groupBy(*tie_keys)
            .agg(collect_list(sort_key).alias("_splitters"))
        )
        bucket_index = zeroifnull(
            array_size(F.filter("_splitters", lambda x: x < sort_key))
        )
        joined = lookup(df, splitters, tie_keys, nulls_match=True)
        df = materialize_table(
            joined.withColumn(_CUT, array_append(_CUT, bucket_index)).drop("_splitters")
        )


def _evaluate_across_slices(
    hot_df: DataFrame,
    keys: Sequence[str],
    window_funcs: dict[str, SliceableWindowFunction],
) -> DataFrame:
    slice_keys = [*keys, _SLICE]
    aliases = {name: f"_across_{name}" for name in window_funcs}
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    summaries = hot_df.groupBy(*slice_keys).agg(
        *(func.summarize(func.value).alias(name) for name, func in window_funcs.items())
    )
    cross_slice_df = summaries.select(
        *slice_keys,
        *(
            func.over(F.col(name), cross_slice_window).alias(aliases[name])
            for name, func in window_funcs.items()
        ),
    )
    in_slice_window = Window.partitionBy(*slice_keys).orderBy(_POSITION)
    columns = {
        name: func.within(in_slice_window, F.col(aliases[name]))
        for name, func in window_funcs.items()
    }
    joined = lookup(
        hot_df, materialize_table(cross_slice_df), slice_keys, nulls_match=True
    )
    return joined.withColumns(columns).drop(*aliases.values())
