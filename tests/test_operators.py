"""Test the operators against brute-force results, using data with a heavily skewed key."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from tests.support import collect_by_key, make_df, values
from truecurve.operators.chains import find_reachable_nodes
from truecurve.operators.joins import (
    key_filter,
    lookup,
    null_safe_semi_join,
    null_safe_anti_join,
)
from truecurve.operators.ordered import (
    OrderedGroups,
    next_value,
    group_total,
    previous_non_null,
    running_total,
    total_before,
)
from truecurve.operators.versions import latest_per_key
from truecurve.session import materialize_table


@pytest.fixture
def steps():
    """Return (key, step, value) rows. The null key has half of them and a long run of nulls."""
    rng = random.Random(0)
    keys = [None] * 300 + ["hot"] * 150 + [f"k{rng.randrange(60)}" for _ in range(150)]
    return [
        (k, i, None if 40 < i < 250 else rng.choice([1, 1, 2, None]))
        for i, k in enumerate(keys)
    ]


def groups_of(steps):
    groups = defaultdict(list)
    for key, step, value in steps:
        groups[key].append((step, value))
    return groups.values()


def ordered(spark, steps):
    df = make_df(spark, "key string, step int, value int", steps)
    groups = OrderedGroups.of(df, ["key"], ["step"])
    assert set(values(groups.hot, "key")) == {None, "hot"}
    return groups


def test_window_functions_span_slices_of_skewed_group(sliced_spark, steps):
    value = col("value")
    windowed = ordered(sliced_spark, steps).looking(
        last_seen=previous_non_null(value),
        next_step=next_value(col("step")),
        before=total_before(value),
        so_far=running_total(value),
        total=group_total(value),
    )
    actual = collect_by_key(windowed.rows, "step")
    for group in groups_of(steps):
        non_null = [value for _, value in group if value is not None]
        for index, (step, current_value) in enumerate(group):
            preceding = [value for _, value in group[:index] if value is not None]
            assert actual[step]["last_seen"] == (preceding[-1] if preceding else None)
            next_step = group[index + 1][0] if index + 1 < len(group) else None
            assert actual[step]["next_step"] == next_step
            assert actual[step]["so_far"] == sum(preceding) + (current_value or 0)
            assert actual[step]["before"] == sum(preceding)
            assert actual[step]["total"] == (sum(non_null) if non_null else None)


def test_runs_are_numbered_across_slices(sliced_spark, steps):
    actual = collect_by_key(
        ordered(sliced_spark, steps).numbering_runs(col("value"), "run").rows, "step"
    )
    for group in groups_of(steps):
        for number, (_, run) in enumerate(
            itertools.groupby(group, key=lambda row: row[1]), 1
        ):
            assert {actual[step]["run"] for step, _ in run} == {number}


def test_skewed_group_is_partitioned_evenly(sliced_spark, steps):
    df = ordered(sliced_spark, steps).rows
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < len(steps) / 5


def random_chain_links(seed):
    """Generate chains that terminate, dangle, cycle, lack a start or have unreachable nodes."""
    rng, links = random.Random(seed), {}
    for chain, length in enumerate(
        [1, 1, 2, 3, 4, 7, 8, 9, 15, 16, 17, 31, 32, 33, 70] * 2
    ):
        nodes = ["start", *(f"n{i}" for i in range(1, length))]
        links[chain] = dict(
            zip(nodes, [*nodes[1:], rng.choice([None, "lost", rng.choice(nodes)])])
        )
        if chain >= 15:
            links[chain] |= {f"stray{i}": rng.choice(nodes) for i in range(3)}
            del links[chain][rng.choice([*nodes, "stray0"])]
    return links


@pytest.mark.parametrize("short_links", [0, 8, 1000])
def test_finds_reachable_nodes_in_chains_of_any_length(spark, short_links):
    links, expected = random_chain_links(3), set()
    for chain, successors in links.items():
        node = "start"
        while node is not None and (chain, node) not in expected:
            expected.add((chain, node))
            node = successors.get(node)
    rows = [
        (chain, *link)
        for chain, successors in links.items()
        for link in successors.items()
    ]
    links_df = make_df(spark, "chain bigint, node string, next string", rows)
    assert values(
        find_reachable_nodes(links_df, "start", short_links), "chain", "node"
    ) == sorted(expected)


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = make_df(spark, "key string", [("a",), ("b",), ("",), (None,)])
    names_df = make_df(spark, "key string, name string", [("a", "A"), (None, "Nobody")])
    assert values(lookup(df, names_df, ["key"]), "name") == [None, None, None, "A"]
    assert values(null_safe_semi_join(df, names_df, ["key"]), "key") == [None, "a"]
    assert values(null_safe_anti_join(df, names_df, ["key"]), "key") == ["", "b"]


def test_lookup_against_latest_versions_splits_skewed_key(sliced_spark):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        sliced_spark.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    sliced_spark.conf.set("spark.sql.shuffle.partitions", "32")
    key = (
        when(col("id") % 3 == 0, 0)
        .otherwise(col("id") % 5000)
        .cast("string")
        .alias("key")
    )
    skewed_df = sliced_spark.range(120_000, numPartitions=16).select(
        key, xxhash64("id").alias("payload")
    )
    versions_df = sliced_spark.range(10_000).select(
        (col("id") % 5000).cast("string").alias("key"), "id"
    )
    joined_df = lookup(skewed_df, latest_per_key(versions_df, ["key"], ["id"]), ["key"])
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("id").alias("rows"), F.max("payload")
    )
    partition_sizes = values(partition_stats_df, "rows")
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 120_000 / 10


def test_long_chain_is_traversed_in_single_pass(spark):
    """Scanning all links at every step would take hours on a chain this long."""
    links_df = spark.range(300_000).selectExpr(
        "0 AS chain", "string(id) node", "string(id + 1) next"
    )
    assert find_reachable_nodes(links_df, "0", short_links=300_000).count() == 300_001


def test_wide_column_breaks_ties_in_skewed_group_without_being_sampled(
    sliced_spark, monkeypatch
):
    rng, sampled_columns = random.Random(0), []
    rows = [
        ("hot", n % 2, rng.choice(["copy", f"text {rng.random()}"]))
        for n in range(3000)
    ]
    df = make_df(sliced_spark, "key string, load int, text string", rows)
    original_repartition = type(df).repartitionByRange

    def repartition_spy(self, num_partitions, *columns):
        sampled_columns.extend(columns)
        return original_repartition(self, num_partitions, *columns)

    monkeypatch.setattr(type(df), "repartitionByRange", repartition_spy)
    groups = OrderedGroups.of(df, ["key"], ["load"], wide="text")
    ranked_df = groups.looking(rank=running_total(lit(1))).rows
    assert [
        row[1:] for row in values(ranked_df, "rank", "key", "load", "text")
    ] == sorted(rows)
    assert "load" in sampled_columns and "text" not in sampled_columns
    assert max(values(groups.hot.groupBy("_slice").count(), "count")) < len(rows) / 5


def test_key_filter_uses_predicate_pushdown_for_small_key_sets(spark, capsys):
    stored_df = materialize_table(
        make_df(spark, "key string", [("a",), ("b",), ("c",), (None,)])
    )
    filtered_df = key_filter(
        make_df(spark, "key string", [("a",), ("z",), (None,)]), "key"
    )(stored_df)
    filtered_df.explain("formatted")
    assert "PushedFilters: [Or(In(key" in capsys.readouterr().out
    assert values(filtered_df, "key") == [None, "a"]
