"""Link similar members within groups of any size, without materializing all pairs.

Each group is split into blocks that fit in a task, and its leader is replicated to every block. In
a group of duplicates, this connects nearly all members to the leader in linear time. Only the
unconnected (``loose``) members are then compared with the rest of their group, one tile (a pair of
blocks) at a time. No connection is lost, and a task emits at most one link per input member.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from truecurve.llm.arrays import rebatch_by_group
from truecurve.llm.tasks import Batches, map_batches
from truecurve.operators.frames import union_all
from truecurve.operators.joins import lookup, null_safe_semi_join
from truecurve.session import materialize_table

# Takes a tile's items and a count n; returns the adjacency matrix of the first n against all items.
Matcher = Callable[[pa.Array, int], np.ndarray]

# Takes whole groups with their ``loose`` flags; returns members that include at least one endpoint
# of every link involving a loose member.
CandidateFilter = Callable[[DataFrame], DataFrame]


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each column of a matcher's matrix, the lowest index in its component."""
    n_probes, n_items = adjacency.shape
    labels = np.arange(n_items, dtype=np.int32)
    while True:
        probe_min = np.minimum(
            labels[:n_probes], np.where(adjacency, labels, n_items).min(axis=1)
        )
        item_min = np.where(adjacency, probe_min[:, None], n_items).min(
            axis=0, initial=n_items
        )
        parents = labels.copy()
        np.minimum.at(parents, labels[:n_probes], probe_min)
        np.minimum.at(parents, labels, item_min)
        if np.array_equal(parents, labels):
            return labels
        while not np.array_equal(labels := parents[parents], parents):
            parents = labels


def _link_tiles(df: DataFrame, matcher: Matcher) -> DataFrame:
    """Match the ``probe`` rows against all rows in each tile. The leader, if any, sorts first."""

    def link_batches(batches: Batches) -> Batches:
        for tiles, offsets in rebatch_by_group(
            batches, "group", "block", "probe_block"
        ):
            nodes = tiles["node"].to_numpy()
            items = tiles["item"]
            probe_counts = np.add.reduceat(
                tiles["probe"].to_numpy(False).astype(int), offsets[:-1]
            )
            roots = np.arange(len(nodes))
            for start, end, n_probes in zip(offsets, offsets[1:], probe_counts):
                if n_probes:
                    roots[start:end] = start + component_roots(
                        matcher(items[start:end], n_probes)
                    )
            loose = roots != np.repeat(offsets[:-1], np.diff(offsets))
            loose &= tiles["split"].to_numpy(False)
            links = {
                "group": tiles["group"],
                "node": nodes,
                "root": nodes[roots],
                "loose": loose,
            }
            yield pa.record_batch(links).filter(loose | (nodes != nodes[roots]))

    keys = ["group", "block", "probe_block"]
    order = [desc("probe"), col("node") != col("leader"), "node"]
    tiled = df.select(*keys, "node", "leader", "probe", "split", "item").repartition(
        *keys
    )
    schema = "group long, node long, root long, loose boolean"
    return map_batches(tiled.sortWithinPartitions(*keys, *order), link_batches, schema)


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col))


def _build_tiles(members: DataFrame, blocks: DataFrame, probes: DataFrame) -> DataFrame:
    """Pair every block of a group's probes with every block of its members."""
    probes = members.join(probes, ["group", "node"], "left_semi").drop("block")
    probe_block_counts = materialize_table(
        probes.groupBy("group").agg(ceil(F.sum("load")).alias("probe_blocks"))
    )
    probe_side = (
        probes.join(probe_block_counts, "group")
        .withColumns({"probe": lit(True), "probe_block": _block_id("probe_blocks")})
        .join(blocks, "group")
    )
    probe_block_ids = explode(sequence(lit(0), col("probe_blocks") - 1))
    member_side = members.join(probe_block_counts, "group").withColumns(
        {"probe": lit(False), "probe_block": probe_block_ids}
    )
    return probe_side.unionByName(member_side).withColumn("split", lit(False))


def link_groups(
    members: DataFrame,
    matcher: Matcher,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return links (``node``, ``root``) with the same connectivity as ``matcher`` in each group.

    Each member has a ``group``, a ``node`` unique within it, the ``item`` to compare, a ``load`` as
    a fraction of block capacity, and a ``rank``. The member with the lowest rank is the leader; the
    more central it is, the less work remains. An optional ``candidate_filter`` can select a smaller
    set of probes than all loose members.
    """
    members = materialize_table(members)
    groups = members.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"),
        F.min(struct("rank", "node"))["node"].alias("leader"),
    )
    members = members.join(materialize_table(groups), "group").withColumns(
        {"block": _block_id("blocks"), "split": col("blocks") > 1}
    )
    unsplit = members.filter(~col("split"))
    split = materialize_table(members.filter("split"))
    # Replicate each leader to its group's blocks with a join, so no single task makes every copy.
    blocks = split.select("group", "block").distinct()
    is_leader = col("node") == col("leader")
    leader_replicas = lookup(blocks, split.filter(is_leader).drop("block"), ["group"])
    blocked = union_all([unsplit, split.filter(~is_leader), leader_replicas])
    blocked = blocked.withColumns({"probe_block": lit(0), "probe": lit(True)})
    intra_block_links = materialize_table(_link_tiles(blocked, matcher))

    probes = intra_block_links.filter("loose").select("group", "node", "loose")
    if candidate_filter and not probes.isEmpty():
        unresolved = null_safe_semi_join(
            split, probes.select("group").distinct(), ["group"]
        )
        flagged = unresolved.join(probes, ["group", "node"], "left").fillna(
            {"loose": False}
        )
        probes = materialize_table(candidate_filter(flagged).select("group", "node"))
    if probes.isEmpty():
        return intra_block_links.select("node", "root")
    cross_block_links = _link_tiles(_build_tiles(split, blocks, probes), matcher)
    return intra_block_links.unionByName(cross_block_links).select("node", "root")
