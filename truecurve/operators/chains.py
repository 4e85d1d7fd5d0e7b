"""Traversal of linked lists of any length.

A links table has the columns ``chain``, ``node`` and ``next``. Each node of a chain has one row,
and ``next`` is null at the end of the chain. Links may dangle, merge or form cycles.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    struct,
)

from truecurve.operators.joins import lookup
from truecurve.session import run_concurrently, materialize_table

SHORT_CHAIN_LINKS = 10_000


def find_reachable_nodes(
    links: DataFrame, start_node: str, short_links: int = SHORT_CHAIN_LINKS
) -> DataFrame:
    """Return the (``chain``, ``node``) pairs reachable from ``start_node`` in each chain.

    The final node may have no row in ``links``. A chain of at most ``short_links`` links is
    traversed in one task. Longer chains stay distributed and need a number of joins that is
    logarithmic in their length. ``links`` is read several times and should be materialized.
    """
    chain_lengths = links.groupBy("chain").agg(count("*").alias("links"))
    max_length = chain_lengths.agg(F.max("links")).first()[0] or 0
    if max_length <= short_links:
        return _traverse_sequentially(links, start_node)
    long_chains = chain_lengths.filter(col("links") > short_links).select("chain")
    short_chain_nodes = _traverse_sequentially(
        lookup(links, long_chains, ["chain"], "left_anti"), start_node
    )
    long_chain_nodes = _traverse_by_pointer_doubling(
        lookup(links, long_chains, ["chain"], "left_semi"), start_node, max_length
    )
    return short_chain_nodes.unionByName(long_chain_nodes)


def _traverse_sequentially(links: DataFrame, start_node: str) -> DataFrame:
    """Traverse each chain in a UDF, with one hash lookup per link.

    Spark's built-in maps use linear search, which would make the traversal quadratic.
    """

    def traverse_chain(nodes: list[str], successors: list[str | None]) -> list[str]:
        unvisited = dict(zip(nodes, successors))
        visited = set()
        node = start_node
        while node is not None:
            visited.add(node)
            node = unvisited.pop(node, None)
        return list(visited)

    @arrow_udf("array<string>")
    def traverse_udf(nodes: pa.Array, successors: pa.Array) -> pa.Array:
        reachable = map(traverse_chain, nodes.to_pylist(), successors.to_pylist())
        return pa.array(reachable, pa.list_(pa.string()))

    return (
        links.groupBy("chain")
        .agg(collect_list(struct("node", "next")).alias("links"))
        .select(
            "chain",
            explode_outer(traverse_udf("links.node", "links.next")).alias("node"),
        )
    )


def _traverse_by_pointer_doubling(
    links: DataFrame, start_node: str, max_length: int
) -> DataFrame:
    """Traverse chains with joins, doubling the pointer span and the visited range on each pass."""
    visited = links.select("chain", lit(start_node).alias("node")).distinct()
    pointers = links.filter(col("next").isNotNull())
    for _ in range(max_length.bit_length()):
        visited, pointers = _double_pointers(visited, pointers)
    return visited


def _double_pointers(visited: DataFrame, pointers: DataFrame) -> list[DataFrame]:
    """Run one pointer-doubling pass.

    Results are materialized as tables because checkpoints would propagate a squared size estimate.
    """
    reachable = visited.unionByName(_follow_pointers(visited, pointers)).distinct()
    targets = pointers.select(
        "chain", col("node").alias("origin"), col("next").alias("node")
    )
    doubled = _follow_pointers(targets, pointers).withColumnsRenamed(
        {"node": "next", "origin": "node"}
    )
    return run_concurrently(
        visited.sparkSession,
        lambda: materialize_table(reachable),
        lambda: materialize_table(doubled),
    )


def _follow_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each ``node`` with its pointer's target, dropping nodes that have no pointer."""
    joined = lookup(nodes, pointers, ["chain", "node"], "inner")
    return joined.withColumn("node", col("next")).drop("next")
