"""Helpers for reading corpus tables and joining narrow results back to wide document rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from truecurve.session import TUNING_CONF, set_defaults

# Row limit for broadcasting tables of a few numeric columns. Affects query plans, never results.
BROADCAST_ROWS_SETTING = "spark.truecurve.llm.broadcastRows"
BROADCAST_ROWS = 400_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    set_defaults(spark, TUNING_CONF)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def other_columns(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of ``df`` not in ``excluded``, ignoring case as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [column(name) for name in df.columns if name.lower() not in excluded_lower]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def document_key() -> Column:
    """Build a key from the id and text hash to distinguish documents with null or duplicate ids.

    Spark compares struct fields null-safely, so this works as a join key even if the id is null.
    """
    return struct(
        col("doc_id").cast("long").alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is within the limit."""
    return broadcast(df) if df.count() <= _broadcast_limit(df) else df


def split_by_keys(
    docs: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches of the materialized ``keys``.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast to
    avoid shuffling documents. With enough keys to saturate it, every document is a possible match.
    """
    num_words = _broadcast_limit(keys)
    if keys.count() >= 64 * num_words:
        return docs, docs.filter(lit(False))
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    word_idx = pmod(shiftright(xxhash64(key), 6), lit(num_words))
    mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = broadcast(
        keys.groupBy(word_idx.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    )
    is_set = (word_idx == col(word_col)) & (mask.bitwiseAND(col(bits_col)) != 0)
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, key: str, keep_all: bool
) -> DataFrame:
    """Join a materialized table with at most one row per document, minimizing shuffled text.

    Only the documents that :func:`split_by_keys` cannot rule out are shuffled. With ``keep_all``,
    unmatched documents are kept with null result columns, as in a left join.
    """
    candidates, unmatched = split_by_keys(docs, results, key)
    if not keep_all:
        return candidates.join(results, key)
    return candidates.join(results, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against ``excluded``, a materialized table of distinct keys."""
    if excluded.count() <= _broadcast_limit(excluded):
        return docs.join(broadcast(excluded.select(key)), key, "left_anti")
    flag = unique_column_name(docs, "unwanted")
    flagged = join_document_results(
        docs, excluded.select(key, lit(True).alias(flag)), key, keep_all=True
    )
    return flagged.filter(isnull(flag)).drop(flag)
