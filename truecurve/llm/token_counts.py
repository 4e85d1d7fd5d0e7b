"""Exact SentencePiece token counts that run BPE merges only for words that need them.

Two properties are established once from the vocabulary alone. First, no piece has a space after a
non-space character, so a text can be split before each run of spaces into pre-tokens that encode
independently. Second, most pieces that start with a space encode to themselves. A pre-token that
matches such a "whole token" counts as one token and skips the merges.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from truecurve.llm.arrays import Texts, lengths_to_offsets
from truecurve.llm.tasks import derive_from_text
from truecurve.llm.word_encoder import WORD_BLOCK_BYTES, WordCache

# SentencePiece's whitespace marker. It is also treated as a space when it occurs in input text.
_SPACE_MARK = "▁"


class TokenCounter:
    """Token counter for a BPE model with byte fallback, a prefix space and no normalization."""

    _PROBE = "  ﬁ A\tÅ  "

    def __init__(self, path: str):
        self._model = Path(path).read_bytes()
        processor = self._library
        vocab = {
            piece_id: processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(processor.get_piece_size())
        }
        if (
            any(" " in piece.lstrip(" ") for piece in vocab.values())
            or processor.normalize(self._PROBE).replace(_SPACE_MARK, " ")
            != " " + self._PROBE
            or not any(map(processor.is_byte, vocab))
        ):
            raise ValueError(
                f"the words of a text do not merge on their own under {path}"
            )
        self.whole_tokens = pa.array(self._prove_whole(vocab), pa.large_binary())

    def __getstate__(self) -> dict:
        return {"_model": self._model, "whole_tokens": self.whole_tokens}

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(lambda words: [len(ids) for ids in self._merge(words)])

    def _merge(self, pre_tokens: list[bytes]) -> list[list[int]]:
        """Encode pre-tokens, prepending a dummy word to absorb SentencePiece's prefix space."""
        prefix_length = len(self._library.encode("a"))
        encoded = self._library.encode(
            [b"a" + word for word in pre_tokens], num_threads=1
        )
        return [ids[prefix_length:] for ids in encoded]

    def _prove_whole(self, vocab: dict[int, str]) -> list[bytes]:
        """Return the vocabulary pieces that are pre-tokens and encode to just their own id."""
        words = {
            piece_id: piece.encode()
            for piece_id, piece in vocab.items()
            if piece.startswith(" ")
        }
        encoded = self._merge(list(words.values()))
        return [
            word
            for (piece_id, word), ids in zip(words.items(), encoded)
            if ids == [piece_id]
        ]

    def count(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and the number of those tokens that skipped merging."""
        space_marker = _SPACE_MARK.encode()
        raw_texts = texts.to_arrow().to_pylist()
        normalized = Texts.of(
            [text and b" " + text.replace(space_marker, b" ") for text in raw_texts]
        )
        boundaries = np.append(
            normalized.runs(normalized.data == 32)[0], len(normalized.data)
        )
        words = Texts(normalized.data, boundaries).to_arrow().dictionary_encode()

        is_whole = pc.is_in(words.dictionary, self.whole_tokens).to_numpy(False)
        token_counts = np.ones(len(is_whole), np.int64)
        token_counts[~is_whole] = self._memo.lookup(
            words.dictionary.filter(~is_whole).to_numpy(False).tolist()
        )

        word_ids = words.indices.to_numpy()
        text_offsets = np.searchsorted(boundaries, normalized.offsets)
        return tuple(
            np.diff(lengths_to_offsets(counts[word_ids])[text_offsets])
            for counts in (token_counts, is_whole)
        )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace ``text`` with ``n_bytes``, ``n_tokens`` and ``n_whole_tokens``, without a shuffle.

    ``n_tokens`` matches SentencePiece's ``encode`` without BOS and EOS tokens. ``n_whole_tokens``
    counts the tokens that took the fast path. Null or empty texts have zero tokens, and long texts
    are never truncated. Rows are counted independently, regardless of id or duplicates. Other
    columns are preserved unless named like an output column. Empty input produces empty output.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(model_path))

    def compute_counts(texts: Texts) -> list[pa.Array]:
        return [
            pa.array(counts) for counts in (texts.lengths, *counter.value.count(texts))
        ]

    schema_ddl = "n_bytes long, n_tokens long, n_whole_tokens long"
    return derive_from_text(docs, compute_counts, schema_ddl, WORD_BLOCK_BYTES)
