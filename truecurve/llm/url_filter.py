"""Apply URL allow and block rules with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, so each rule covers an interval
of the sorted keys, and any two intervals are nested or disjoint. URLs are range-partitioned by key,
each rule is replicated to the ranges it overlaps, and a single scan per range tracks the active
rules on a stack. Neither side is broadcast, and salting spreads a skewed host across ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract,
    reverse,
    sequence,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from truecurve.llm.corpus import other_columns
from truecurve.llm.expressions import ascii_lower
from truecurve.llm.ranges import to_sortable_hex, find_range_index, sample_range_bounds
from truecurve.llm.tasks import Batches, map_batches

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass
class _HostRules:
    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)


class RuleStack:
    """Active rules for the current host and its parent domains during a sorted scan."""

    def __init__(self):
        self._range = None
        self._hosts: list[_HostRules] = []

    def advance(self, range_index: int, key: str) -> None:
        """Advance to ``key``, popping the rules whose intervals end before it."""
        if range_index != self._range:
            self._range, self._hosts = range_index, []
        while self._hosts and not key.startswith(self._hosts[-1].key):
            self._hosts.pop()

    def push(self, key: str, host: str, path: str, verdict: str) -> None:
        """Add a rule whose interval starts at the current key."""
        if not self._hosts or self._hosts[-1].key != key:
            self._hosts.append(_HostRules(key, host))
        self._hosts[-1].verdicts[path] = verdict
        self._hosts[-1].path_lengths.add(len(path))

    def longest_fit(self, path: str) -> tuple[str | None, str | None]:
        """Return the longest active rule whose path is a prefix of ``path``, and its verdict."""
        rule = verdict = None
        for entry in self._hosts:
            for prefix in (path[:length] for length in entry.path_lengths):
                if prefix in entry.verdicts and len(entry.host) + len(prefix) >= len(
                    rule or ""
                ):
                    rule = entry.host + prefix
                    verdict = entry.verdicts[prefix]
        return rule, verdict


def _match_rules(batches: Batches) -> Batches:
    stack = RuleStack()
    for batch in batches:
        rules, verdicts = [], []
        columns = (
            batch[name].to_pylist()
            for name in ("range", "key", "host", "path", "verdict")
        )
        for range_index, key, host, path, verdict in zip(*columns):
            stack.advance(range_index, key)
            if verdict is not None:
                stack.push(key, host, path, verdict)
            else:
                rule, verdict = stack.longest_fit(path)
                rules.append(rule)
                verdicts.append(verdict)
        urls = batch.select(["page", "host", "path"]).filter(
            pc.is_null(batch["verdict"])
        )
        urls = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from (host, path, verdict) tuples. Prefer files for large rule sets."""
    schema = StructType.fromDDL(RULE_SCHEMA)
    columns = [
        pa.array([rule[i] for rule in rules], pa.string()) for i in range(len(schema))
    ]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def _reverse_host_labels(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.", -1)), ".")


def _rules_by_range(rules: DataFrame, bounds: list[str]) -> DataFrame:
    """Deduplicate the rules and replicate each to every range its interval overlaps."""
    reversed_host = _reverse_host_labels(col("host"))
    # "/" sorts immediately after ".", so it gives the interval's upper bound.
    key = concat(reversed_host, lit("."))
    end = concat(reversed_host, lit("/"))
    return (
        rules.filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", key)
        .withColumn(
            "range",
            explode(
                sequence(find_range_index(key, bounds), find_range_index(end, bounds))
            ),
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    A rule (:data:`RULE_SCHEMA`) matches its host and all subdomains when its path is a prefix of
    the URL path. The longest rule wins; ties go to the longer host, then to ``block``. Unmatched
    URLs get a null rule and the ``default`` verdict. A task holds only the rules for one host and
    its parent domains at a time.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated. A
    null rule path matches every path; rules with a null host or unknown verdict are ignored. All
    rows are preserved, including duplicates, as are all columns not named like an output column.
    These are shuffled once, so drop unneeded wide columns first. Either input may be empty.
    """
    url = coalesce(make_valid_utf8(col("url").cast("string")), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    urls = pages.select(
        struct(*other_columns(pages, "host", "path", "rule", "verdict")).alias("page"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
        to_sortable_hex(xxhash64(url, spark_partition_id())).alias("salt"),
    ).withColumn("key", concat(_reverse_host_labels(col("host")), lit(".")))

    # A salted key stays within the interval of every rule that covers the unsalted key.
    salted_key = concat("key", "salt")
    bounds = sample_range_bounds(urls, salted_key)
    merged_df = (
        urls.withColumn("range", find_range_index(salted_key, bounds))
        .drop("salt")
        .unionByName(_rules_by_range(rules, bounds), allowMissingColumns=True)
        .repartition("range")
        .sortWithinPartitions("range", "key", col("verdict").asc_nulls_last())
    )
    match_schema = StructType.fromDDL(
        "host string, path string, rule string, verdict string"
    )
    result_df = map_batches(
        merged_df, _match_rules, StructType([merged_df.schema["page"], *match_schema])
    )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return result_df.select("page.*", "host", "path", "rule", verdict)
