"""Exact substring deduplication of a corpus using run-length indexes.

A corpus-wide suffix array would have to fit on one machine. Instead, texts are split into anchored
pieces (:mod:`truecurve.llm.anchors`), so that all occurrences of a window share the same anchor:

* An anchor that occurs once cannot match anywhere else, so most text is never shuffled.
* Identical pieces are deduplicated into one variant with a count, however many copies exist.
* All variants of an anchor go to the same shard. A task builds the shard's run-length index,
  streams the matching statistics of its pieces and marks the long matches.
* An anchor with too many variants, such as a boilerplate line, is split again with a longer anchor,
  and finally with the full window. This handles hot-key skew without losing matches.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    inline,
    left,
    lit,
    shiftleft,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from truecurve.llm.anchors import split_by_anchors
from truecurve.llm.arrays import Texts, slices_by_size, rebatch_by_group
from truecurve.llm.corpus import (
    column,
    document_key,
    join_document_results,
    other_columns,
    text_or_empty,
    unique_column_name,
    with_text,
)
from truecurve.llm.expressions import with_substrings
from truecurve.llm.run_length_index import RunLengthIndex
from truecurve.llm.tasks import Batches, map_batches, iter_text_blocks
from truecurve.operators.joins import lookup, null_safe_semi_join
from truecurve.session import materialize_table

MIN_LENGTH = 400
SHARD_BYTES = 1 << 19

_CUT_BLOCK_BYTES = 1 << 17
_CONTENT_KEY_COLUMNS = ["anchor", "digest_high", "digest_low", "length"]
_KEY_FIELD = "key struct<id: long, text_hash: long>"
_SPAN_FIELDS = f"{_KEY_FIELD}, start long, length long"
_RUNS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
_CUT_FIELDS = "n_bytes long, n_removed long, n_spans long, kept binary"


def _fingerprint_pieces(
    segments: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Split document segments into pieces and return their positions and hashes, without text."""

    def process_batches(batches: Batches) -> Batches:
        for batch, texts in iter_text_blocks(batches, "bytes", _CUT_BLOCK_BYTES):
            for pieces in split_by_anchors(texts, window, anchor_length):
                row_indices = pieces.pop("owner")
                pieces["start"] += batch["start"].to_numpy()[row_indices]
                yield pa.record_batch({"key": batch["key"].take(row_indices), **pieces})

    schema = f"{_SPAN_FIELDS}, anchor long, digest_high long, digest_low long, periodic boolean"
    return map_batches(
        segments.select("key", "start", "bytes"), process_batches, schema
    )


def _filter_shared_anchors(pieces: DataFrame) -> DataFrame:
    """Keep candidate pieces whose anchor recurs, in another piece or within the same one."""
    pieces = materialize_table(pieces)
    anchor_counts = pieces.groupBy("anchor").agg(
        F.sum(1 + col("periodic").cast("int")).alias("uses")
    )
    return materialize_table(
        null_safe_semi_join(pieces, anchor_counts.filter(col("uses") > 1), ["anchor"])
    )


def _unresolved_variants(variants: DataFrame) -> DataFrame:
    """Return all variants of anchors with a single-copy variant, adding the anchor's total bytes."""
    anchor_stats = variants.groupBy("anchor").agg(
        F.sum(col("length") + 1).alias("anchor_bytes"), F.min("copies").alias("fewest")
    )
    return lookup(
        variants, anchor_stats.filter(col("fewest") == 1), ["anchor"], "inner"
    )


def _with_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the ``bytes`` of pieces, reading each document once for all of its pieces."""
    piece = struct("start", "length", "anchor", "anchor_bytes")
    pieces_by_doc = materialize_table(
        pieces.groupBy("key").agg(collect_list(piece).alias("pieces"))
    )
    substrings = with_substrings(col("bytes"), col("pieces"))
    return join_document_results(texts, pieces_by_doc, "key", keep_all=False).select(
        "key", inline(substrings)
    )


def _find_long_matches(pieces: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Find the spans of pieces covered by a window that occurs more than once in their shard."""

    def process_batches(batches: Batches) -> Batches:
        for batch, group_offsets in rebatch_by_group(batches, "anchor"):
            symbol_offsets = (
                Texts.of(batch["bytes"]).offsets[group_offsets] + group_offsets
            )
            for first, end in slices_by_size(symbol_offsets, shard_bytes):
                shard = batch[group_offsets[first] : group_offsets[end]]
                texts = Texts.of(shard["bytes"])
                match_lengths = RunLengthIndex(texts, window).matching_statistics()
                starts, ends = texts.runs(match_lengths >= window)
                row_indices = texts.owners(starts)
                shift = (
                    shard["start"].to_numpy()[row_indices] - texts.offsets[row_indices]
                )
                spans = {"start": starts + shift, "length": ends - starts + window - 1}
                yield pa.record_batch({"key": shard["key"].take(row_indices), **spans})

    partitioned = pieces.select("anchor", "key", "start", "bytes").repartition("anchor")
    return map_batches(
        partitioned.sortWithinPartitions("anchor"), process_batches, _SPAN_FIELDS
    )


def _search_segments(
    texts: DataFrame, within: DataFrame | None, window: int
) -> DataFrame:
    """Return the segments to search: full texts, or ``within`` runs of at least ``window`` bytes."""
    if within is None:
        return texts.withColumn("start", lit(0).cast("long"))
    long_runs = F.filter("runs", lambda run: run["length"] >= window)
    runs_by_doc = within.select("key", long_runs.alias("runs")).filter(
        F.size("runs") > 0
    )
    substrings = with_substrings(col("bytes"), col("runs"))
    return join_document_results(texts, runs_by_doc, "key", keep_all=False).select(
        "key", inline(substrings)
    )


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    within: DataFrame | None = None,
) -> DataFrame:
    """Find overlapping spans (``key``, ``start``, ``length``) covering exactly the repeated bytes.

    ``within`` is a materialized table of the maximal ``runs`` covered by shorter repeats, by
    ``key``. Every longer repeat falls inside one of these runs, so the remaining text is skipped.
    """
    if not (1 <= min_length <= 1 << 16 and 1 <= shard_bytes <= 1 << 20):
        raise ValueError(
            "min_length must be from 1 to 2**16, and shard_bytes from 1 to 2**20"
        )
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    segments, span_dfs = _search_segments(texts, within, min_length), []
    for anchors_per_window in sorted(
        {1 + 3 * min_length // 4, 1 + min_length // 25, 1}, reverse=True
    ):
        pieces = _filter_shared_anchors(
            _fingerprint_pieces(
                segments, min_length, min_length - anchors_per_window + 1
            )
        )
        variants = materialize_table(
            pieces.groupBy(*_CONTENT_KEY_COLUMNS)
            .agg(
                count("*").alias("copies"), F.min(struct("key", "start")).alias("place")
            )
            .select(*_CONTENT_KEY_COLUMNS, "copies", "place.*")
        )
        # Join on position to avoid skew: one content key may occur in a third of the documents.
        duplicates = pieces.join(
            variants.filter(col("copies") == 1), ["key", "start"], "left_anti"
        )
        unresolved = materialize_table(_unresolved_variants(variants))
        is_hot = (col("anchor_bytes") > shard_bytes) & lit(anchors_per_window > 1)
        pieces_to_index = _with_bytes(unresolved.filter(~is_hot), texts)
        span_dfs += [
            duplicates,
            _find_long_matches(pieces_to_index, min_length, shard_bytes),
        ]
        if unresolved.filter(is_hot).isEmpty():
            break
        segments = _with_bytes(unresolved.filter(is_hot), texts)
    return reduce(
        DataFrame.union, (spans.select("key", "start", "length") for spans in span_dfs)
    )


def _gaps(spans: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Return the gaps before, between and after sorted spans packed as ``start << 32 | end``."""
    starts = spans >> 32
    max_ends = np.maximum.accumulate(spans & 0xFFFFFFFF)
    gap_indices = np.flatnonzero(starts[1:] > max_ends[:-1])
    return [
        (0, starts[0]),
        *zip(max_ends[gap_indices], starts[gap_indices + 1]),
        (max_ends[-1], size),
    ]


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's ``spans``, packed and sorted for :func:`_gaps`."""
    span = shiftleft("start", 32) + col("start") + col("length")
    packed = spans.select("key", span.alias("span"))
    return packed.groupBy("key").agg(sort_array(collect_set("span")).alias("spans"))


def _covered_runs(spans: DataFrame) -> DataFrame:
    """Merge each document's spans into maximal ``runs`` and count their bytes as ``n_repeated``."""

    def merge_spans(packed: np.ndarray) -> list[tuple[int, int]]:
        return [
            (start, end - start) for (_, start), (end, _) in pairwise(_gaps(packed, 0))
        ]

    def process_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            runs = [merge_spans(packed) for packed in batch["spans"].to_numpy(False)]
            byte_counts = [sum(length for _, length in doc_runs) for doc_runs in runs]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "runs": pa.array(runs, _RUNS_ARROW_TYPE),
                    "n_repeated": byte_counts,
                }
            )

    schema = (
        f"{_KEY_FIELD}, runs array<struct<start: long, length: long>>, n_repeated long"
    )
    return materialize_table(
        map_batches(_collect_spans_by_document(spans), process_batches, schema)
    )


def _find_repeats_by_document(
    docs: DataFrame, min_length: int, shard_bytes: int, count_from: int | None
) -> DataFrame:
    """Find documents with ``spans`` to remove or, if ``count_from`` is set, ``n_repeated`` bytes."""
    if count_from is None:
        return _collect_spans_by_document(
            find_repeated_spans(docs, min_length, shard_bytes)
        )
    if not 1 <= count_from <= min_length:
        raise ValueError("count_from must be from 1 to min_length")
    repeated_runs = _covered_runs(find_repeated_spans(docs, count_from, shard_bytes))
    spans_to_remove = _collect_spans_by_document(
        find_repeated_spans(docs, min_length, shard_bytes, within=repeated_runs)
    )
    return repeated_runs.drop("runs").join(spans_to_remove, "key", "full")


def _cut_repeated_spans(
    docs: DataFrame,
    passthrough_cols: list[Column],
    drop_partial_chars: bool,
    min_length: int,
    shard_bytes: int,
    count_from: int | None = None,
) -> DataFrame:
    """Remove repeats and return a struct of ``passthrough_cols``, the counts and remaining bytes."""
    repeats = _find_repeats_by_document(docs, min_length, shard_bytes, count_from)
    texts = docs.select(
        document_key().alias("key"),
        struct(*passthrough_cols).alias("carried"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    annotated = join_document_results(
        texts, materialize_table(repeats), "key", keep_all=True
    ).drop("key")
    if count_from is not None:
        struct_with_count = col("carried").withField(
            "n_repeated", zeroifnull("n_repeated")
        )
        annotated = annotated.withColumn("carried", struct_with_count).drop(
            "n_repeated"
        )
    schema = StructType([annotated.schema["carried"], *StructType.fromDDL(_CUT_FIELDS)])

    def remove_spans(text: bytes, spans: np.ndarray | None) -> tuple[bytes, int]:
        if spans is None:
            return text, 0
        parts = [text[start:end] for start, end in _gaps(spans, len(text))]
        if drop_partial_chars:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts), len(parts) - 1

    def process_batches(batches: Batches) -> Batches:
        for batch, originals in iter_text_blocks(batches, "bytes"):
            cleaned, span_counts = zip(
                *map(
                    remove_spans,
                    batch["bytes"].to_pylist(),
                    batch["spans"].to_numpy(False),
                )
            )
            counts = (
                originals.lengths,
                originals.lengths - [len(text) for text in cleaned],
                np.array(span_counts),
            )
            columns = [
                batch["carried"],
                *map(pa.array, counts),
                pa.array(cleaned, pa.binary()),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return map_batches(annotated, process_batches, schema)


def cut_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    count_from: int | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_bytes``, ``n_removed``, ``n_spans`` and the UTF-8 bytes ``kept``.

    A byte is removed if it belongs to a ``min_length``-byte substring that also occurs at another
    position, in the same document or a different one. All occurrences are removed, and matches
    never cross document boundaries. ``shard_bytes`` affects performance only, not the result.

    If ``count_from`` is set, a final ``n_repeated`` column counts the bytes in repeats of at least
    that length, removed or not. It reports passages too short to remove and does not affect removal.

    Null or empty texts have zero bytes; long texts are not truncated. Duplicate rows count as
    repeats, so the text is removed from every copy. Ids may be null or non-unique. All rows are
    preserved, as are all other columns unless their name collides with an output column. Empty
    input produces empty output.
    """
    result_cols = StructType.fromDDL(_CUT_FIELDS).names
    count_cols = [] if count_from is None else ["n_repeated"]
    passthrough_cols = other_columns(docs, "text", *result_cols, *count_cols)
    deduplicated = _cut_repeated_spans(
        docs, passthrough_cols, False, min_length, shard_bytes, count_from
    )
    return deduplicated.select("carried.*", *result_cols).select(
        *passthrough_cols, *result_cols, *count_cols
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeats from ``text`` as in :func:`cut_repeats`, preserving all rows and columns.

    Characters split by a span boundary are dropped entirely. Texts may become empty, null texts
    stay null, and ``n_chars`` is recomputed if the column exists.
    """
    # Pass through an empty-string placeholder for the text so that nulls are preserved.
    passthrough_cols = [
        *other_columns(docs, "text"),
        left(col("text"), lit(0)).alias("text"),
    ]
    cleaned_col = unique_column_name(docs, "kept")
    deduplicated = _cut_repeated_spans(
        docs, passthrough_cols, True, min_length, shard_bytes
    )
    deduplicated = deduplicated.select(
        "carried.*", col("kept").cast("string").alias(cleaned_col)
    )
    return with_text(deduplicated, concat("text", cleaned_col)).select(
        *map(column, docs.columns)
    )
