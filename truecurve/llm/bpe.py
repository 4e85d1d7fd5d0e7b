"""BPE encoding and decoding, with a token id cache for chunks shared across documents.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same
chunks wherever it appears. Spark counts chunks by digest across the corpus, encodes the repeated
ones once, most frequent first up to a byte budget, and broadcasts the result. Other chunks are
encoded once per block of documents. The documents themselves are never shuffled.

A chunk boundary can fall inside a word, where the chunks' ids differ from the document's. The text
around each boundary is therefore re-encoded, extending outwards until the new ids exactly match
those of the chunks on either side.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from truecurve.llm.arrays import Texts, uint64_windows, lengths_to_offsets
from truecurve.llm.corpus import document_key, other_columns
from truecurve.llm.expressions import with_substrings
from truecurve.llm.tasks import (
    Batches,
    DerivedBatch,
    derive_from_text,
    map_batches,
    map_last_column,
    valid_utf8_text,
    iter_text_blocks,
)
from truecurve.llm.word_encoder import (
    TOKEN_ID_DTYPE,
    WORD_BLOCK_BYTES,
    WordEncoder,
    find_word_boundaries,
)
from truecurve.session import materialize_table

CHUNK_BYTES = 512
SHARED_BYTES = 16 << 20

_HASH_WINDOW = 8
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Equally frequent chunks are split into this many hash buckets, each cached in full or not at all.
_LOTS = 64
# Per-entry overhead counted against the cache budget, which also bounds the number of entries.
_ENTRY_BYTES = 128


def chunk_boundaries(texts: Texts, chunk_bytes: int) -> np.ndarray:
    """Return the text boundaries and the split points between them, about ``chunk_bytes`` apart.

    Texts are split after each 8-byte window with a small hash, unless that would split a UTF-8
    character or the previous such window is too close, as happens in periodic text.
    """
    hashes = (
        uint64_windows(texts.data)[: max(0, len(texts.data) - _HASH_WINDOW)]
        * _HASH_FACTOR
    )
    splits = (
        np.flatnonzero(hashes <= np.uint64((2**64 - 1) // chunk_bytes)) + _HASH_WINDOW
    )
    text_start = texts.offsets[texts.owners(splits)]
    is_valid = (splits - text_start >= _HASH_WINDOW) & (
        texts.data[splits] & 0xC0 != 0x80
    )
    splits = splits[is_valid]
    text_start = text_start[is_valid]
    gaps = np.minimum(np.diff(splits, prepend=0), splits - text_start)
    return np.union1d(splits[gaps >= chunk_bytes // 8], texts.offsets)


class ChunkCodec(WordEncoder):
    """Encodes blocks of texts chunk by chunk, and decodes lists of token ids."""

    def encode_chunked(
        self, texts: Texts, cache: Mapping[bytes, bytes], chunk_bytes: int
    ) -> pa.ListArray:
        """Return the token ids of each text. ``cache`` maps chunk digests to precomputed ids."""
        boundaries = chunk_boundaries(texts, chunk_bytes)
        ids = self._chunk_ids(Texts(texts.data, boundaries), cache)
        starts, ends, core_ids = self._agreeing_cores(texts, boundaries, ids)

        # Re-encode the gaps between cores, including any chunks whose core failed validation.
        parts = np.unique(np.concatenate([starts, ends, texts.offsets]))
        is_core = np.isin(parts[:-1], starts)
        part_ids = np.empty(len(is_core), object)
        part_ids[is_core] = core_ids
        part_ids[~is_core] = self._ids(
            texts.spans(parts[:-1][~is_core], parts[1:][~is_core])
        )

        packed = Texts.of(part_ids.tolist())
        offsets = (
            packed.offsets[np.searchsorted(parts, texts.offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), packed.data.view(np.int32)
        )

    def _ids(self, strings: pa.Array) -> np.ndarray:
        return self.encode(Texts.of(strings)).to_arrow().to_numpy(False)

    def _chunk_ids(self, chunks: Texts, cache: Mapping[bytes, bytes]) -> np.ndarray:
        dict_encoded = chunks.to_arrow().dictionary_encode()
        strings = dict_encoded.dictionary
        ids = np.fromiter(
            map(cache.get, map(xxh3_128_digest, strings.to_numpy(False))), object
        )
        is_cache_miss = np.equal(ids, None)
        ids[is_cache_miss] = self._ids(strings.filter(is_cache_miss))
        return ids[dict_encoded.indices.to_numpy()]

    def _agreeing_cores(
        self, texts: Texts, boundaries: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and ids of chunk cores that encode the same in the full text.

        A core spans a chunk's first to last word boundary. It is valid if re-encoding the chunk's
        remaining prefix and suffix gives exactly the ids that the chunk starts and ends with.
        """
        word_boundaries = find_word_boundaries(texts)
        starts = word_boundaries[np.searchsorted(word_boundaries, boundaries[:-1])]
        ends = word_boundaries[
            np.searchsorted(word_boundaries, boundaries[1:], side="right") - 1
        ]
        candidates = np.flatnonzero(starts < ends)
        prefixes = self._ids(texts.spans(boundaries[candidates], starts[candidates]))
        suffixes = self._ids(texts.spans(ends[candidates], boundaries[candidates + 1]))
        core_ids = np.full(len(ids), None, object)
        for i, token_ids, prefix, suffix in zip(
            candidates, ids[candidates], prefixes, suffixes
        ):
            if token_ids.startswith(prefix) and token_ids.endswith(suffix, len(prefix)):
                core_ids[i] = token_ids[len(prefix) : len(token_ids) - len(suffix)]
        is_valid = np.not_equal(core_ids, None)
        return starts[is_valid], ends[is_valid], core_ids[is_valid]

    @cached_property
    def _token_strings(self) -> pa.Array:
        """Token strings indexed by id, with a trailing null for out-of-range ids."""
        ids = range(max(self.tokenizer.get_vocab().values()) + 2)
        return pa.array(map(self.tokenizer.id_to_token, ids), pa.string())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids as ``tokenizers`` does, including special tokens."""
        tokens = self._token_strings
        flat = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        flat = np.minimum(flat, len(tokens) - 1)
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        in_vocab = tokens.is_valid().to_numpy(False)[flat]
        if not in_vocab.all():
            flat, offsets = flat[in_vocab], lengths_to_offsets(in_vocab)[offsets]
        if self.tokenizer.decoder is None:
            return pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, tokens.take(flat)), " "
            )
        batch = [row_ids.tolist() for row_ids in np.split(flat, offsets[1:-1])]
        return pa.array(
            self.tokenizer.decode_batch(batch, skip_special_tokens=False), pa.string()
        )


def find_repeated_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return the ``digest``, ``length``, ``copies`` and one location of each repeated chunk."""

    def hash_chunks(batches: Batches) -> Batches:
        for rows, texts in iter_text_blocks(batches, "text"):
            chunks = Texts(texts.data, chunk_boundaries(texts, chunk_bytes))
            text_idx = texts.owners(chunks.offsets[:-1])
            digests = map(xxh3_128_digest, chunks.to_arrow().to_numpy(False))
            yield pa.record_batch(
                {
                    "digest": pa.array(digests, pa.binary()),
                    "length": chunks.lengths,
                    "owner": rows["owner"].take(text_idx),
                    "start": chunks.offsets[:-1] - texts.offsets[text_idx],
                }
            )

    return (
        map_batches(
            _keyed_texts(docs),
            hash_chunks,
            "digest binary, length long, owner long, start long",
        )
        .groupBy("digest", "length")
        .agg(
            count("*").alias("copies"),
            F.min("owner").alias("owner"),
            min_by("start", "owner").alias("start"),
        )
        .filter(col("copies") > 1)
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        xxhash64(document_key()).alias("owner"), valid_utf8_text().alias("text")
    )


def _select_chunks_to_cache(chunks: DataFrame, budget: int) -> DataFrame:
    """Select the most frequent chunks that fit in ``budget`` bytes, including entry overhead."""
    priority = col("copies") * _LOTS + pmod(xxhash64("digest"), lit(_LOTS))
    buckets = chunks.groupBy(priority.alias("lot")).agg(
        F.sum(col("length") + _ENTRY_BYTES)
    )
    # Each bucket costs more than _ENTRY_BYTES, so this many buckets always exhaust the budget.
    for bucket, cost in buckets.orderBy(desc("lot")).take(
        max(0, budget) // _ENTRY_BYTES + 1
    ):
        budget -= cost
        if budget < 0:
            return chunks.filter(priority > bucket)
    return chunks


def shared_chunk_ids(
    docs: DataFrame, codec: Broadcast, chunk_bytes: int, shared_bytes: int
) -> dict[bytes, bytes]:
    """Map digests to token ids for the most frequent chunks, up to ``shared_bytes`` of text."""

    def encode_chunks(batches: Batches) -> Batches:
        for _, chunks in iter_text_blocks(batches, "chunk", WORD_BLOCK_BYTES):
            digests = pa.array(
                map(xxh3_128_digest, chunks.to_arrow().to_numpy(False)), pa.binary()
            )
            ids = codec.value.encode(chunks).to_arrow().cast(pa.binary())
            yield pa.record_batch({"digest": digests, "ids": ids})

    selected = _select_chunks_to_cache(
        materialize_table(find_repeated_chunks(docs, chunk_bytes)), shared_bytes
    )
    spans = selected.groupBy("owner").agg(
        collect_list(struct("start", "length")).alias("at")
    )
    chunks = (
        _keyed_texts(docs)
        .join(broadcast(spans), "owner")
        .select(inline(with_substrings(col("text").cast("binary"), col("at"))))
        .select(make_valid_utf8(col("bytes").cast("string")).alias("chunk"))
        .distinct()
    )
    encoded = map_batches(chunks, encode_chunks, "digest binary, ids binary").toArrow()
    return dict(zip(encoded["digest"].to_pylist(), encoded["ids"].to_pylist()))


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    shared_bytes: int = SHARED_BYTES,
) -> DataFrame:
    """Replace ``text`` with ``ids``, exactly as ``tokenizers`` encodes it without special tokens.

    ``with_decoded`` adds the output of :func:`decode` in the same pass. ``chunk_bytes`` and
    ``shared_bytes`` affect performance only, never the ids.

    Null or empty text produces an empty list, and long text is never truncated. All rows are kept,
    including duplicates, regardless of their id. Other columns are kept unless an output column has
    the same name. Empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    codec = sc.broadcast(ChunkCodec(tokenizer_path))
    cache = sc.broadcast(shared_chunk_ids(docs, codec, chunk_bytes, shared_bytes))

    def encode_block(texts: Texts) -> list[pa.Array]:
        ids = codec.value.encode_chunked(texts, cache.value, chunk_bytes)
        return [ids, codec.value.decode(ids)] if with_decoded else [ids]

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return derive_from_text(docs, encode_block, schema, WORD_BLOCK_BYTES // 2)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``ids`` with ``decoded`` text, matching ``tokenizers`` with special tokens included.

    A null list decodes to an empty string, and null or unknown ids are skipped. All rows and other
    columns are kept, except an input column named ``decoded``.
    """
    codec = df.sparkSession.sparkContext.broadcast(ChunkCodec(tokenizer_path))

    def decode_batches(batches: Batches) -> Iterator[DerivedBatch]:
        return (
            (batch, [codec.value.decode(batch["value"])])
            for batch in filter(len, batches)
        )

    ids = col("ids").try_cast("array<int>")
    input_df = df.select(*other_columns(df, "ids", "decoded"), ids)
    return map_last_column(
        input_df, decode_batches, StructType.fromDDL("decoded string")
    )
