"""A CRF tagger that detects PII from word shapes and nearby context keywords.

A word shape maps uppercase letters to ``A``, other letters to ``a`` and digits to ``9``.
The keywords are the only literal words in the model, so it cannot leak its training data.
"""

import re
import string
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from truecurve.llm import crf
from truecurve.llm.arrays import Texts, is_group_start
from truecurve.llm.pii_patterns import Span

# Words that precede PII, appear within it, or precede a non-PII number.
CONTEXT_KEYWORDS = """
    mr mrs ms dr prof name born birth dob ssn passport iban account phone tel fax call mobile
    card password passwd pwd token secret key api_key apikey bearer street avenue road lane
    [at] [dot] version order invoice isbn commit checksum sha1 md5 page ref
""".split()

_SEPARATORS = string.whitespace + "=\"'<>{}|"
_TRAILING_PUNCTUATION = ".,;:!?)"
_MAX_SHAPE_LENGTH = 64
# Context window: relative token offset -> number of shape features used from that token.
_FEATURES_PER_OFFSET = {0: 5, -1: 2, 1: 2, -2: 1, 2: 1}

_KEYWORD_VARIANTS = pa.array(
    [
        keyword + suffix
        for suffix in ("", ".", ":", ",")
        for keyword in CONTEXT_KEYWORDS
    ],
    pa.large_binary(),
)
_IS_WORD_BYTE = bytes(chr(byte) not in _SEPARATORS for byte in range(256))
_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)


@lru_cache(maxsize=50_000)
def _shape_features(shape: bytes) -> tuple[str, ...]:
    """Extract a shape's features, context features first. An empty shape means no token."""
    word = shape.decode()
    stripped = word.rstrip(_TRAILING_PUNCTUATION)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    if len(re.findall("[aA]9|9[aA]", short_shape)) >= 3:
        short_shape = "mixed " + "".join(sorted(set(short_shape)))
    n_digits = stripped.count("9")
    length_bucket = min(len(stripped) // 4, 10)
    return (
        f"outline {short_shape}",
        f"closing {word[len(stripped) :][:1]}",
        f"shape {re.sub('a+', 'a', stripped) if n_digits and length_bucket < 6 else ''}",
        f"size {length_bucket} {''.join(sorted(set(stripped)))}",
        f"digits {min(n_digits, 20)} {'a' in stripped.lower()}",
    )


class _TokenizedBlock:
    """A tokenized block of texts. Each line is a separate CRF sequence."""

    def __init__(self, texts: Texts):
        self.raw = texts.data.tobytes()
        self.starts, self.ends = texts.runs(
            np.frombuffer(self.raw.translate(_IS_WORD_BYTE), bool)
        )
        line_breaks = np.union1d(np.flatnonzero(texts.data == ord("\n")), texts.offsets)
        self.line_offsets = np.unique(np.searchsorted(self.starts, line_breaks))

        shapes = self._as(self.raw.translate(_SHAPE_TABLE)).dictionary_encode()
        unique_shapes = [*shapes.dictionary.to_numpy(False), b""]
        self.features = [
            _shape_features(shape[-_MAX_SHAPE_LENGTH:]) for shape in unique_shapes
        ]
        self._shapes = shapes.indices.to_numpy()
        variant_ids = (
            pc.index_in(self._as(self.raw.lower()), _KEYWORD_VARIANTS)
            .fill_null(-1)
            .to_numpy()
        )
        self._cues = np.where(
            variant_ids < 0, variant_ids, variant_ids % len(CONTEXT_KEYWORDS)
        )

    def _as(self, normalized: bytes) -> pa.Array:
        return Texts.of([normalized]).spans(self.starts, self.ends)

    def neighbours(self, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shape and keyword ids at ``offset`` from each token, or -1 if absent."""
        shape_ids = np.roll(self._shapes, -offset)
        keyword_ids = np.roll(self._cues, -offset)
        first_tokens = self.line_offsets[:-1]
        last_tokens = self.line_offsets[1:] - 1
        for step in range(abs(offset)):
            boundary = np.clip(
                first_tokens + step if offset < 0 else last_tokens - step,
                first_tokens,
                last_tokens,
            )
            shape_ids[boundary] = keyword_ids[boundary] = -1
        return shape_ids, keyword_ids


class Tagger:
    """A CRF tagger trained on texts labelled with PII spans of arbitrary kinds."""

    def __init__(self, examples: Sequence[tuple[str, Sequence[Span]]]):
        self._kinds = [
            None,
            *sorted({span.kind for _, spans in examples for span in spans}),
        ]
        self._numbers: dict[tuple[int, str], int] = {}
        texts = Texts.of([text for text, _ in examples])
        tokens = _TokenizedBlock(texts)
        if not len(tokens.starts):
            return

        def register_feature(feature: tuple[int, str]) -> int:
            return self._numbers.setdefault(feature, len(self._numbers) + 1)

        features = np.hstack(
            [table[rows] for table, rows in self._lookups(tokens, register_feature)]
        )
        labels = np.zeros(len(features), np.int64)
        for (text, spans), offset in zip(examples, texts.offsets):
            for kind, *bounds in spans:
                start, end = (
                    offset + len(text[: max(0, bound)].encode()) for bound in bounds
                )
                first_token = np.searchsorted(tokens.ends, start, side="right")
                labels[first_token : np.searchsorted(tokens.starts, end)] = (
                    self._kinds.index(kind)
                )
        weights_shape = len(self._numbers) + 1, len(self._kinds)
        lengths = np.diff(tokens.line_offsets)
        self._weights, self._transitions = crf.fit(
            features, labels, lengths, weights_shape
        )

    @staticmethod
    def _lookups(tokens: _TokenizedBlock, get_feature_id):
        """Yield feature id lookup tables, each paired with every token's row index into it."""
        for offset, count in _FEATURES_PER_OFFSET.items():
            shape_ids, keyword_ids = tokens.neighbours(offset)
            names_by_shape = [features[:count] for features in tokens.features]
            yield np.array(
                [
                    [get_feature_id((offset, name)) for name in names]
                    for names in names_by_shape
                ]
            ), shape_ids
            yield np.array(
                [
                    [get_feature_id((offset, f"cue {keyword}"))]
                    for keyword in [*CONTEXT_KEYWORDS, ""]
                ]
            ), keyword_ids

    def tag(self, texts: Texts) -> list[list[Span]]:
        """Return each text's predicted PII spans in order, excluding trailing punctuation."""
        spans_by_text = [[] for _ in range(len(texts))]
        tokens = _TokenizedBlock(texts)
        if not (self._numbers and len(tokens.starts)):
            return spans_by_text
        scores = np.zeros((len(tokens.starts), len(self._kinds)), np.float32)
        for table, rows in self._lookups(
            tokens, lambda feature: self._numbers.get(feature, 0)
        ):
            scores += self._weights[table].sum(axis=1).take(rows, axis=0)
        labels = crf.viterbi(scores, self._transitions, np.diff(tokens.line_offsets))

        run_offsets = np.union1d(
            np.flatnonzero(is_group_start(labels)), tokens.line_offsets
        )
        pii_runs = np.flatnonzero(labels[run_offsets[:-1]])
        starts = tokens.starts[run_offsets[pii_runs]]
        ends = tokens.ends[run_offsets[pii_runs + 1] - 1]
        kinds = [self._kinds[label] for label in labels[run_offsets[pii_runs]]]
        byte_offset = char_offset = 0
        for text_index, kind, start, end in zip(
            texts.owners(starts), kinds, starts, ends
        ):
            if byte_offset < texts.offsets[text_index]:
                byte_offset = texts.offsets[text_index]
                char_offset = 0
            char_offset += len(tokens.raw[byte_offset:start].decode())
            byte_offset = start
            if length := len(
                tokens.raw[start:end].decode().rstrip(_TRAILING_PUNCTUATION)
            ):
                spans_by_text[text_index].append(
                    Span(kind, char_offset, char_offset + length)
                )
        return spans_by_text
