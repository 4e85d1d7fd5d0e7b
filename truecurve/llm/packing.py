"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(k+1) of the capacity and at most 1/k of it is in size class k, and a sequence
of class k holds exactly k pieces. No decision depends on other sequences, so each task packs its
own documents in a streaming pass, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    raise_error,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from truecurve.llm.tasks import Batches, map_batches, valid_utf8_text, iter_text_blocks
from truecurve.llm.word_encoder import TOKEN_ID_DTYPE, WORD_BLOCK_BYTES, WordEncoder

_NUMERIC_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_SEQUENCES_PER_PARTITION = 1 << 33
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def piece_lengths(n_tokens: int, capacity: int, max_slack: float) -> Iterator[int]:
    """Split a document into lengths that each leave at most ``max_slack`` of their slot unused.

    A remainder that would waste more is split to exactly fill a slot of the next smaller size.
    """
    while n_tokens:
        size_class = capacity // n_tokens
        fits = size_class and n_tokens >= (1 - max_slack) * (capacity // size_class)
        length = n_tokens if fits else capacity // (size_class + 1)
        yield length
        n_tokens -= length


def pack_harmonic(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Fill one open sequence per size class, then pack the leftovers with first-fit decreasing."""
    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)
    yield from _first_fit_decreasing(
        [p for pending in open_bins.values() for p in pending], capacity
    )


def _first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    sequences, remaining = [], []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        idx = next(
            (i for i, free in enumerate(remaining) if free >= piece.length),
            len(remaining),
        )
        if idx == len(remaining):
            sequences.append([])
            remaining.append(capacity)
        sequences[idx].append(piece)
        remaining[idx] -= piece.length
    return sequences


def _to_record_batch(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            rows.append((*piece[:-1], sequence_id, offset, piece.ids))
            offset += piece.length
    *numeric, ids = zip(*rows)
    columns = [
        *(pa.array(values, pa.int64()) for values in numeric),
        pa.array(ids, pa.binary()),
    ]
    return pa.record_batch(columns, names=[*_NUMERIC_COLUMNS, "ids"])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_slack: float = 0.04,
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each and pack them into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``
    tokens, its ``length``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian uint32 values. The pieces of a sequence are adjacent and in order. Sequence ids
    are unique but not consecutive, and depend on the input partitioning, not on row order within a
    partition. ``max_slack`` trades splits for padding: at 1, only documents longer than
    ``capacity`` are split.

    A null or empty text yields only the EOS token, and a long text spans as many sequences as
    needed. Duplicate rows and rows with a null id are all packed. Other columns are ignored, and
    empty input gives empty output.
    """
    if capacity < 1 or not 0 <= max_slack <= 1:
        raise ValueError("capacity must be positive and max_slack between 0 and 1")
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_path))
    eos_bytes = eos_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")

    def tokenize_and_split(batches: Batches) -> Iterator[Piece]:
        for batch, texts in iter_text_blocks(batches, "text", WORD_BLOCK_BYTES):
            encoded = encoder.value.encode(texts).to_arrow().to_pylist()
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids += eos_bytes
                start = 0
                n_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
                for length in piece_lengths(n_tokens, capacity, max_slack):
                    piece_bytes = ids[
                        TOKEN_ID_DTYPE.itemsize
                        * start : TOKEN_ID_DTYPE.itemsize
                        * (start + length)
                    ]
                    yield Piece(doc_id, start, length, n_tokens, piece_bytes)
                    start += length

    def pack_batches(batches: Batches) -> Batches:
        for partition_id, group in groupby(
            filter(len, batches), lambda b: b["part"][0].as_py()
        ):
            sequences = pack_harmonic(tokenize_and_split(group), capacity)
            numbered = enumerate(sequences, partition_id * _SEQUENCES_PER_PARTITION)
            while chunk := list(islice(numbered, 1 + _TOKENS_PER_BATCH // capacity)):
                yield _to_record_batch(chunk)

    # Sort within partitions so that a retried task builds the same sequences.
    sorted_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        valid_utf8_text().alias("text"),
        spark_partition_id().alias("part"),
    ).sortWithinPartitions("doc_id", "text")
    return map_batches(
        sorted_docs,
        pack_batches,
        "".join(f"{name} long, " for name in _NUMERIC_COLUMNS) + "ids binary",
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of :func:`pack_documents` into one training row per ``sequence_id``.

    ``ids`` holds exactly ``capacity`` token ids; those after the first ``n_tokens`` are padding.
    ``doc_ids`` and ``lengths`` list the pieces in order, as needed to build an attention mask. A
    sequence longer than ``capacity`` fails the query. A null ``doc_id`` is preserved, other columns
    are ignored, and empty input gives empty output.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    overflow = raise_error(f"the pieces were packed for more than {capacity} tokens")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            when(col("n_tokens") <= capacity, padded).otherwise(overflow).alias("ids"),
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
