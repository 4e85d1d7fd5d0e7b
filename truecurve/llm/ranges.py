"""Range partitioning with explicit bounds, so that adjacent ranges can be identified.

Spark's range partitioner does not expose its bounds and resamples them for every plan. Here a
row's range is a deterministic function of the row, so it is stable across passes and retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    lpad,
    sort_array,
    substring,
    when,
    xxhash64,
)

from truecurve.llm.corpus import text_or_empty
from truecurve.llm.expressions import constant_array

_SAMPLES_PER_RANGE = 20
_RANGES_PER_PARTITION = 4
_BOUND_CHARS = 300


def to_sortable_hex(number: Column, digits: int = 16) -> Column:
    """Format a 64-bit integer as a fixed-width hex string that sorts in unsigned order."""
    return lpad(F.hex(number), digits, "0")


def document_sort_key() -> Column:
    """Build a string key that sorts documents by id, nulls last, breaking ties by text hash."""
    unsigned_id = col("doc_id").cast("long").bitwiseXOR(lit(-(1 << 63)))
    text_hash = to_sortable_hex(xxhash64(text_or_empty()))
    return concat(coalesce(to_sortable_hex(unsigned_id), lit("Z")), text_hash)


def sample_range_bounds(df: DataFrame, key: Column) -> list[str]:
    """Return sorted lower bounds of a string key that split ``df`` into balanced ranges.

    The first bound is the minimum key, and there are a few ranges per shuffle partition. Bounds
    come from a fixed-size sample, which only affects load balance. Very long keys are truncated.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(substring(key, 1, _BOUND_CHARS).alias("key"))
    count, min_key = keys.agg(F.count("key"), F.min("key")).first()
    if not count:
        return [""]
    fraction = min(
        1.0, _SAMPLES_PER_RANGE * _RANGES_PER_PARTITION * n_partitions / count
    )
    sample = sort_array(collect_list("key"))
    bounds = F.filter(sample, lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0)
    return sorted({min_key, *keys.sample(fraction, seed=1).agg(bounds).first()[0]})


def find_range_index(key: Column, lower_bounds: list[str]) -> Column:
    """Binary search for the index of the last range starting at or before ``key``, or 0 if none."""
    bounds = constant_array(lower_bounds, "string")
    strides = [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda i, stride: when(get(bounds, i + stride) <= key, i + stride).otherwise(i),
    )
