"""Tokenize a corpus word by word, caching results so each distinct word is encoded only once."""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from truecurve.llm.arrays import Texts, is_space

TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger blocks deduplicate more words; this size keeps a task's arrays near 100 MB.
WORD_BLOCK_BYTES = 4 << 20

_IS_PUNCTUATION = bytes(chr(byte) in ".,;:!?" for byte in range(256))


def vocabulary_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


class WordCache:
    """Bounded two-generation cache of ``compute`` results for short words."""

    _LONGEST_WORD = 64

    def __init__(self, compute: Callable[[list[bytes]], list], capacity: int = 500_000):
        self._compute, self._capacity = compute, capacity
        self._recent, self._older = {}, {}

    def lookup(self, words: list[bytes]) -> list:
        """Return the value for each word, computing all cache misses in one call."""
        if len(self._recent) > self._capacity:
            self._recent, self._older = {}, self._recent
        values = list(map(self._recent.get, words))
        misses = []
        for i in [i for i, value in enumerate(values) if value is None]:
            if (value := self._older.pop(words[i], None)) is None:
                misses.append(i)
            else:
                values[i] = self._recent[words[i]] = value
        for i, value in zip(misses, self._compute([words[i] for i in misses])):
            values[i] = value
            if len(words[i]) <= self._LONGEST_WORD:
                self._recent[words[i]] = value
        return values


def find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets of text boundaries and unambiguous word boundaries.

    A word ends at ASCII whitespace after a visible character, or at sentence punctuation after an
    ASCII letter. Characters sharing a lead byte with non-ASCII whitespace do not count as visible.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 32)
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_punctuation = np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
    is_boundary[1:-1] |= is_punctuation & ((data[:-1] | 32) - np.uint8(ord("a")) < 26)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Encoder backed by a ``tokenizers`` file, without special tokens, truncation or padding.

    Tokens must not cross a boundary from :func:`find_word_boundaries`. This holds for byte-level
    BPE and BPE with end-of-word markers; a tokenizer that fails a check on a probe string is
    rejected. Broadcast the encoder so each Python worker builds the tokenizer and cache once.
    """

    _PROBE = "It's  a probe,\n\n of\twords    and 12 345 cafés in the end "

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        probe_ids = self.encode(Texts.of([self._PROBE])).data.view(TOKEN_ID_DTYPE)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if not np.array_equal(
            probe_ids, self._library_ids(self._PROBE.encode())
        ) or any(
            token.lstrip
            or token.rstrip
            or len(find_word_boundaries(Texts.of([token.content]))) > 2
            for token in added_tokens
        ):
            raise ValueError(f"the tokens of {path} depend on text beyond their word")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._merge)

    def _library_ids(self, text: bytes) -> np.ndarray:
        [encoded] = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoded.ids, TOKEN_ID_DTYPE)

    def _merge(self, words: list[bytes], batch_size: int = 500) -> list[bytes]:
        """Encode words in batches, joined by a separator token, to amortize per-call overhead."""
        separator = next(iter(self.tokenizer.get_added_tokens_decoder().items()), None)
        encoded = []
        for batch in (
            words[i : i + batch_size] for i in range(0, len(words), batch_size)
        ):
            if separator:
                ids = self._library_ids(separator[1].content.encode().join(batch))
                sep_offsets = TOKEN_ID_DTYPE.itemsize * np.flatnonzero(
                    ids == separator[0]
                )
            if separator and len(sep_offsets) == len(batch) - 1:
                starts, id_bytes = [
                    0,
                    *(sep_offsets + TOKEN_ID_DTYPE.itemsize).tolist(),
                ], ids.tobytes()
                encoded += [
                    id_bytes[start:end]
                    for start, end in zip(starts, [*sep_offsets.tolist(), None])
                ]
            else:
                encoded += [self._library_ids(word).tobytes() for word in batch]
        return encoded

    def encode(self, texts: Texts) -> Texts:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        boundaries = find_word_boundaries(texts)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        encoded_words = self._memo.lookup(words.dictionary.to_numpy(False).tolist())
        ids = Texts.of(pa.array(encoded_words, pa.large_binary()).take(words.indices))
        return Texts(ids.data, ids.offsets[np.searchsorted(boundaries, texts.offsets)])
