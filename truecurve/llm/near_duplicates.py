"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact verification.

1. Compute signatures in one pass. All documents with the same shingle set become one node.
2. Compare the odd sketches of nodes that share a band. Matches form candidate clusters.
3. Fetch only the candidates' texts, and verify each cluster's links on the full shingle sets.
4. Take the connected components of those links as the duplicate groups.

Both comparisons use :func:`link_groups`, so no bucket or cluster is capped or expanded into pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from truecurve.llm.arrays import mix64
from truecurve.llm.components import connected_components
from truecurve.llm.corpus import (
    broadcast_if_small,
    column,
    document_key,
    join_document_results,
    unique_column_name,
    exclude_documents,
)
from truecurve.llm.linking import link_groups
from truecurve.llm.minhash import SIGNATURE_FIELDS, SimilarityConfig, shingle_sets
from truecurve.llm.tasks import (
    Batches,
    derive_from_text,
    map_batches,
    valid_utf8_text,
    iter_text_blocks,
)
from truecurve.operators.joins import lookup
from truecurve.session import materialize_table

# Number of texts a task compares at once. Blocks of sketches are four times as large.
BLOCK_DOCUMENTS = 128
_BLOCK_SHINGLES = 200_000


def _distinct_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty set, keeping its first document's ``key``."""
    first_doc = F.min(struct(col("key.id").isNull(), "key", "bands", "sketch"))
    return materialize_table(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("set_key", "n_shingles")
        .agg(first_doc.alias("first"), count("*").alias("copies"))
        .select(
            monotonically_increasing_id().alias("node"),
            *(
                "set_key",
                "n_shingles",
                "copies",
                "first.key",
                "first.bands",
                "first.sketch",
            ),
        )
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node LSH buckets, deduplicating buckets with the same nodes."""
    banded = nodes.select("node", explode("bands").alias("group"))
    buckets = materialize_table(
        banded.groupBy("group")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("roll"))
        .filter(col("size") > 1)
        .groupBy("size", "roll")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    return banded.join(broadcast_if_small(buckets), "group", "left_semi")


def _with_roots(components: DataFrame) -> DataFrame:
    roots = components.select(col("root").alias("node"), "root").distinct()
    return components.unionByName(roots)


def _find_candidates(
    nodes: DataFrame, similarity: SimilarityConfig, block: int
) -> DataFrame:
    """Return the nodes whose sketch matches another node's, each with its cluster's ``root``."""
    members = _bucket_members(nodes).join(nodes, "node")
    sketches = members.select(
        "group",
        "node",
        col("sketch").alias("item"),
        lit(1 / (4 * block)).alias("load"),
        (-col("copies")).alias("rank"),
    )
    return _with_roots(connected_components(link_groups(sketches, similarity.may_link)))


def _count_exclusive_shingles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the shingles exclusive to each ``node`` within its group, omitting nodes with none."""

    def count_shingles(batches: Batches) -> Batches:
        for batch, texts in iter_text_blocks(batches, "item"):
            shingles, offsets = shingle_sets(texts, similarity.shingle_words)
            groups, nodes = (
                np.repeat(batch[name], np.diff(offsets)) for name in ("group", "node")
            )
            salted = (shingles ^ mix64(groups.view(np.uint64))).view(np.int64)
            distinct, first, counts = np.unique(
                salted, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {"shingle": distinct, "node": nodes[first], "holders": counts}
            )

    texts = members.select("group", "node", "item")
    return (
        map_batches(texts, count_shingles, "shingle long, node long, holders long")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("node").alias("node"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    )


def _worth_probing(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select a small set of probes that covers every link involving a ``loose`` member.

    Neither text's exclusive shingles are in a pair's intersection. So one endpoint of each link is
    central: it could match a text with as many exclusive shingles as its own. To have a link, a
    loose member must be central, or able to match the leader-connected member with the fewest
    exclusive shingles. Each group uses the smaller set: its central members or its eligible loose
    members. For pages that share a template, that set is nearly empty.
    """

    def could_link(other_exclusive_col: str) -> Column:
        max_intersection = col("n_shingles") - col("private")
        min_union = col("n_shingles") + col(other_exclusive_col)
        return 100 * max_intersection >= similarity.percent * min_union

    counts = materialize_table(
        members.select("group", "node", "n_shingles", "loose")
        .join(_count_exclusive_shingles(members, similarity), "node", "left")
        .fillna({"private": 0})
    )
    minima = (
        counts.filter(~col("loose"))
        .groupBy("group")
        .agg(F.min("private").alias("fewest"))
    )
    stats = lookup(counts, minima, ["group"])
    central = could_link("private")
    eligible = col("loose") & (central | could_link("fewest"))
    strategy = stats.groupBy("group").agg(
        (count_if(central) < count_if(eligible)).alias("hubs")
    )
    return lookup(stats, strategy, ["group"]).filter(
        when(col("hubs"), central).otherwise(eligible)
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig, block: int
) -> DataFrame:
    """Return the nodes with a verified near duplicate, each with its component's ``root``."""
    load = greatest(col("n_shingles") / _BLOCK_SHINGLES, lit(1 / block))
    metadata = candidates.select(
        "key",
        "node",
        "n_shingles",
        col("root").alias("group"),
        least(load, lit(0.5)).alias("load"),
        # The original document tends to have the most exact duplicates and the lowest id.
        struct(-col("copies"), "key.id").alias("rank"),
    )
    texts = docs.select(
        document_key().alias("key"), valid_utf8_text().cast("binary").alias("item")
    )
    members = join_document_results(
        texts, materialize_table(metadata), "key", keep_all=False
    )
    candidate_filter = partial(_worth_probing, similarity=similarity)
    links = link_groups(
        members.dropDuplicates(["key"]), similarity.links, candidate_filter
    )
    return _with_roots(connected_components(links))


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its component's ``first`` document key."""
    keyed = docs.select(document_key().alias("key"), "text")
    signatures = materialize_table(
        derive_from_text(keyed, similarity.signatures, SIGNATURE_FIELDS)
    )
    nodes = _distinct_shingle_sets(signatures)
    candidates = _find_candidates(nodes, similarity, block).join(nodes, "node")
    verified = _verify_candidates(docs, candidates, similarity, block)

    sets = nodes.join(verified, "node", "left").filter("root IS NOT NULL OR copies > 1")
    sets = sets.select("set_key", "key", coalesce("root", "node").alias("root"))
    first_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    first_keys = sets.groupBy("root").agg(first_key.alias("first"))
    assignments = materialize_table(
        lookup(sets, first_keys, ["root"]).select("set_key", "first")
    )
    return signatures.join(broadcast_if_small(assignments), "set_key", "left").select(
        "key", "n_shingles", coalesce("first", "key").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are split on ASCII whitespace and ASCII-lowercased; a text with too few words is one
    shingle. A component is identified by its lowest id, and that document is kept. Every link is
    verified exactly. A pair at the threshold is missed with a probability of two in a million, and
    more similar pairs far less often.

    Texts without words, including nulls, are never linked. Long texts are not truncated. Duplicate
    rows get identical results, and texts that share an id are evaluated separately. Null ids sort
    last, so ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored, and empty input gives empty output.
    """
    return _assign_components(docs, similarity, block).select(
        col("key.id").alias("doc_id"),
        "n_shingles",
        col("first.id").alias("component_id"),
        col("key.id").eqNullSafe(col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`find_near_duplicate_groups`.

    Ties on the lowest id are broken by the lowest text hash. Among rows with the same id and text,
    an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    affected = (
        _assign_components(docs, similarity, block)
        .groupBy(
            col("key").alias(key_col), (col("key") == col("first")).alias(keep_col)
        )
        .count()
        .filter(~col(keep_col) | (col("count") > 1))
        .drop("count")
    )
    affected = materialize_table(affected)
    keyed = docs.withColumn(key_col, document_key())
    unaffected = exclude_documents(keyed, affected, key_col).drop(key_col)
    duplicate_keys = affected.filter(col(keep_col))
    if duplicate_keys.isEmpty():
        return unaffected
    deduplicated = (
        keyed.join(broadcast_if_small(duplicate_keys), key_col, "left_semi")
        .withColumn(
            keep_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        .filter(col(keep_col) == 1)
    )
    return unaffected.union(deduplicated.select(*map(column, docs.columns)))
