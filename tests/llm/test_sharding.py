import zlib
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_documents_df,
    run_duckdb_query,
)
from tests.support import assert_same_rows, collect_dicts
from truecurve.llm.corpus import read_table
from truecurve.llm.queries import SHARD_PLACES_SQL, shard_manifest
from truecurve.llm.sharding import assign_shards, write_shards


def reference_sharding(rows, num_shards):
    """Yield the expected (doc_id, size, shard, slot) for each row. Rows must already be sorted."""
    sizes = [len((text or "").encode()) + 8 for _, text in rows]
    offset, shard_counts = 0, Counter()
    for (doc_id, _), size in zip(rows, sizes):
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        yield doc_id, size, shard, shard_counts[shard]
        offset += size
        shard_counts[shard] += 1


@pytest.mark.parametrize("shards", [1, 7, 2000])
def test_assign_shards_matches_sequential_reference(shuffling_spark, shards):
    texts = [
        *EDGE_CASE_TEXTS,
        *("é" * (n * n % 301) for n in range(900)),
        "x" * 200_000,
    ]
    rows = [(-(2**63), "least"), *((3 * i - 500, text) for i, text in enumerate(texts))]
    rows += [(2**63 - 1, "twice")] * 2 + [(None, "no id")] * 300
    sharded_df = assign_shards(
        make_documents_df(shuffling_spark, rows, partitions=5), shards
    )
    assert count_rows(sharded_df, "doc_id", "size", "shard", "slot") == Counter(
        reference_sharding(rows, shards)
    )


def test_shard_manifest_matches_sql_and_is_balanced(spark, sample_dir, sample_texts):
    manifest = collect_dicts(shard_manifest(spark, sample_dir))
    for row in manifest:
        assert row.pop("text_crc32") == zlib.crc32(sample_texts[row["doc_id"]].encode())
        assert (row.pop("law"), row.pop("grown_shard")) == ("bytes", None)
    docs = read_table(spark, sample_dir, "documents")
    assert_same_rows(manifest, run_duckdb_query(SHARD_PLACES_SQL, documents=docs))
    shard_sizes = Counter()
    for row in manifest:
        shard_sizes[row["shard"]] += row["size"]
    max_doc_size = max(row["size"] for row in manifest)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 24) <= max_doc_size
        for shard in range(24)
    )


def test_write_shards_preserves_extra_columns(spark, tmp_path):
    docs = make_documents_df(
        spark, ["abc"] * 6, Size="s", range="r", order="o", carried="c"
    )
    write_shards(docs, 3, str(tmp_path / "shards"))
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert shard_df.columns == [
        "doc_id",
        "text",
        "range",
        "order",
        "carried",
        "size",
        "slot",
    ]
    actual = count_rows(shard_df, "doc_id", "range", "size", "slot")
    assert actual == {(2, "r", 11, 0): 1, (3, "r", 11, 1): 1}


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()
