"""Queries that run each operator on the tables in a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from truecurve.llm import bpe
from truecurve.llm.corpus import read_table, text_or_empty
from truecurve.llm.minhash import SimilarityConfig
from truecurve.llm.near_duplicates import find_near_duplicate_groups
from truecurve.llm.packing import pack_documents
from truecurve.llm.pii import find_pii, train_tagger
from truecurve.llm.pii_examples import generate_synthetic_examples
from truecurve.llm.pii_patterns import PATTERN_KINDS
from truecurve.llm.quality import evaluate_quality
from truecurve.llm.repeats import cut_repeats
from truecurve.llm.sharding import assign_shards
from truecurve.llm.token_counts import count_tokens
from truecurve.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from truecurve.llm.word_encoder import vocabulary_file

URL_POLICY = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
SHARDS = 24
CONTEXT_TOKENS = 4096

# A fifty-word passage is often below the removal threshold, but rarely shorter than this.
PASSAGE_BYTES = 200

# DuckDB reference queries that the tests use to verify URL verdicts and shard assignments.
URL_VERDICTS_SQL = f"""
WITH policy (host, path, verdict) AS (VALUES {", ".join(map(repr, URL_POLICY))}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT urls.*, policy.host || policy.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN policy
    ON ends_with('.' || urls.host, '.' || policy.host) AND starts_with(urls.path, policy.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
SHARD_PLACES_SQL = f"""
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
cut AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * {SHARDS} // (2 * sum(size) OVER ())
        AS shard
    FROM sized
)
SELECT doc_id, size, shard::INTEGER AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM cut
"""


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at 85% similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`URL_POLICY` to each page. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_POLICY)).drop("url")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's checksum and position in the packed 1,024-token sequences."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json")
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes, and hash the remaining text.

    ``n_repeated`` also includes repeats of at least :data:`PASSAGE_BYTES` that are not removed.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2("kept", 256).alias("kept_sha256")
    deduplicated = cut_repeats(docs, count_from=PASSAGE_BYTES)
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", digest, "n_repeated"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's checksum and position in :data:`SHARDS` shards balanced by bytes."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, SHARDS, carry=[col("doc_id"), checksum]).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        # Adding a shard moves every boundary, so this strategy guarantees no assignment afterwards.
        lit(None).cast("int").alias("grown_shard"),
    )


def _format_spans(spans_col: str) -> Column:
    entries = transform(
        spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def _count_spans_of_kind(kind: str) -> Column:
    matching_spans = F.filter("pattern_spans", lambda span: span["kind"] == kind)
    return size(matching_spans).cast("long").alias(f"n_{kind}")


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_pii(docs, train_tagger(generate_synthetic_examples(spark))).select(
        "doc_id",
        *map(_count_spans_of_kind, PATTERN_KINDS),
        sha2(_format_spans("pattern_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(
        docs, vocabulary_file("word_bpe_49k.json"), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and result, with language cutoffs from ``labels``."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return evaluate_quality(docs, labels)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds :data:`CONTEXT_TOKENS`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    token_counts = count_tokens(docs, vocabulary_file("piece_bpe_32k.model"))
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )
