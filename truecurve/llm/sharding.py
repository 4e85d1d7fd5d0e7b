"""Split a corpus into contiguous shards of near-equal byte size using a global prefix sum.

Documents are range-partitioned by id. Per-range totals give each range's offset in the corpus, so
the running sum can be computed for all ranges in parallel.
"""

from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    col,
    count,
    lit,
    octet_length,
    row_number,
    struct,
)

from truecurve.llm.corpus import other_columns, text_or_empty
from truecurve.llm.expressions import constant_array
from truecurve.llm.ranges import (
    document_sort_key,
    find_range_index,
    sample_range_bounds,
)
from truecurve.session import materialize_table


class _PrefixSums:
    """Row and byte offsets of each key range in a manifest."""

    def __init__(self, manifest: DataFrame, num_shards: int):
        bounds = sample_range_bounds(manifest, col("order"))
        self._manifest = manifest
        self._shards = num_shards
        self._range = find_range_index(col("order"), bounds)
        self._rows = [0] * len(bounds)
        sizes = [0] * len(bounds)
        by_range = manifest.select(self._range.alias("range"), "size").groupBy("range")
        for range_index, row_count, size in by_range.agg(
            count("*"), F.sum("size")
        ).collect():
            self._rows[range_index], sizes[range_index] = row_count, size
        self._bytes_before = list(accumulate(sizes, initial=0))
        self._total = max(1, self._bytes_before[-1])

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's global ``rank`` and the ``shard`` that contains its middle byte."""
        range_window = Window.partitionBy("range").orderBy("order", "size")
        running_size = F.sum("size").over(
            range_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        end = (_long_array(self._bytes_before)[col("range")] + running_size).cast(
            "decimal(20,0)"
        )
        scaled_midpoint = (2 * end - col("size")) * self._shards
        row_offset = _long_array(accumulate(self._rows, initial=0))[col("range")]
        return df.withColumn("range", self._range).withColumns(
            {
                "rank": row_offset + row_number().over(range_window) - 1,
                "shard": call_function(
                    "div", scaled_midpoint, lit(2 * self._total)
                ).cast("int"),
            }
        )

    def first_ranks(self) -> list[int]:
        """Return each shard's starting rank, sorting only ranges that span a shard boundary."""
        start_shards = [
            offset * self._shards // self._total for offset in self._bytes_before
        ]
        counts, split_ranges = Counter(), []
        for range_index, row_count in enumerate(self._rows):
            if start_shards[range_index] == start_shards[range_index + 1]:
                counts[start_shards[range_index]] += row_count
            else:
                split_ranges.append(range_index)
        sharded_df = self.place(
            self._manifest.filter(
                array_contains(_long_array(split_ranges), self._range)
            )
        )
        counts.update(dict(sharded_df.groupBy("shard").count().collect()))
        return list(
            accumulate((counts[shard] for shard in range(self._shards)), initial=0)
        )


def _long_array(values: Iterable[int]) -> Column:
    return constant_array(values, "long")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    carry: list[Column] | None = None,
    row_overhead: int = 8,
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (zero-based position in the shard).

    The size is the text's UTF-8 byte length plus ``row_overhead``. Shards are ordered by
    ``doc_id``, and each deviates from the mean shard size by at most the largest document's size.
    The result is independent of input partitioning. ``carry`` selects or derives the columns that
    pass through the single shuffle; it defaults to all columns not named like an output column.

    A null or empty text has size ``row_overhead``. Null ids sort last, ties on id are broken by
    text hash, and duplicate rows get consecutive slots. Documents are never split, so one larger
    than the mean shard size can leave shards empty. Empty input produces empty output.
    """
    if num_shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be positive")
    sized_df = docs.select(
        struct(*(carry or other_columns(docs, "size", "shard", "slot"))).alias(
            "carried"
        ),
        document_sort_key().alias("order"),
        (octet_length(text_or_empty()).cast("long") + row_overhead).alias("size"),
    )
    prefix_sums = _PrefixSums(materialize_table(sized_df.drop("carried")), num_shards)
    slot = col("rank") - _long_array(prefix_sums.first_ranks())[col("shard")]
    return prefix_sums.place(sized_df).select(
        "carried.*", "size", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write documents to a new ``path`` as Parquet, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)
