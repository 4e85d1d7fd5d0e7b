"""PII detection and redaction using validated patterns, plus a CRF for entities they miss.

The model is trained once on a bounded sample of labelled data and broadcast. The corpus is then
tagged in one pass, a block of lines at a time, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from truecurve.llm.arrays import Texts
from truecurve.llm.corpus import column, unique_column_name, with_text
from truecurve.llm.pii_examples import SPANS_TYPE
from truecurve.llm.pii_patterns import Span, find_pattern_spans
from truecurve.llm.pii_tagger import Tagger
from truecurve.llm.tasks import derive_from_text, valid_utf8_text

MAX_EXAMPLES = 10_000

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def train_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on short texts (``text``) and their ``spans``, in :func:`find_pii` format.

    At most ``max_examples`` rows are used, sampled by hash. Null texts and null span lists are
    treated as empty, and spans with a null field are dropped. A tagger trained without any spans
    tags nothing.
    """
    examples = labelled.select(
        valid_utf8_text().alias("text"), col("spans").cast(SPANS_TYPE)
    )
    sample = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    return Tagger(
        [
            (
                text,
                [
                    Span(*span)
                    for span in spans or ()
                    if span and None not in tuple(span)
                ],
            )
            for text, spans in sample
        ]
    )


def _merge_spans(
    text: str, pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    """Return the pattern spans, plus tagger spans that cover an additional letter or digit."""
    if not (pattern_spans and tagger_spans):
        return pattern_spans or tagger_spans
    masked = list(text)
    for _, start, end in pattern_spans:
        masked[start:end] = " " * (end - start)
    added = [
        span
        for span in tagger_spans
        if any(map(str.isalnum, masked[span.start : span.end]))
    ]
    return sorted(pattern_spans + added, key=lambda span: span.start)


def _detect_spans(
    texts: Texts, tagger: Tagger
) -> tuple[list[str], list[list[Span]], list[list[Span]]]:
    """Return the decoded texts, their pattern spans and their merged pattern and tagger spans."""
    strings = texts.to_arrow().cast(pa.large_string()).to_pylist()
    pattern_spans = [[] for _ in strings]
    is_digit_or_at_sign = (texts.data - np.uint8(ord("0")) < 10) | (
        texts.data == ord("@")
    )
    for i in np.unique(texts.owners(np.flatnonzero(is_digit_or_at_sign))):
        pattern_spans[i] = find_pattern_spans(strings[i])
    return (
        strings,
        pattern_spans,
        list(map(_merge_spans, strings, pattern_spans, tagger.tag(texts))),
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace ``text`` with its PII spans: ``pattern_spans`` (patterns only) and ``spans`` (all).

    A span has a ``kind``, and a ``start`` and an exclusive ``end`` in code points. Spans are sorted
    by start, with ties between patterns ordered email, ip, card, phone. The tagger only adds spans.

    A null or empty text has no spans; long texts and lines are not truncated. Each row is processed
    independently, regardless of its id or any duplicates. Other columns are preserved unless an
    output column has the same name. Empty input gives empty output.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_batch(texts: Texts) -> list[pa.Array]:
        return [
            pa.array(spans, _SPANS_ARROW_TYPE)
            for spans in _detect_spans(texts, model.value)[1:]
        ]

    return derive_from_text(
        docs, detect_batch, f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    )


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span found by :func:`find_pii` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans share the first span's placeholder. A null
    text stays null, and ``n_chars`` is recomputed if that column exists.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(texts: Texts) -> list[pa.Array]:
        strings, _, spans = _detect_spans(texts, model.value)
        return [pa.array(map(_redact_text, strings, spans), pa.string())]

    had_text_col = unique_column_name(docs, "had_text")
    redacted_col = unique_column_name(docs, "redacted")
    flagged = docs.withColumn(had_text_col, col("text").isNotNull())
    redacted = derive_from_text(flagged, redact_batch, f"{redacted_col} string")
    result = with_text(redacted, when(col(had_text_col), col(redacted_col)))
    return result.select(*map(column, docs.columns))
