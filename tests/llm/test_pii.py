"""Tests for PII detection and redaction. All names, numbers and credentials are fictitious."""

import hashlib
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_documents_df,
    random_text,
)
from truecurve.llm import crf
from truecurve.llm.arrays import Texts
from truecurve.llm.pii import find_pii, redact_pii, train_tagger
from truecurve.llm.pii_examples import SPANS_TYPE, generate_synthetic_examples
from truecurve.llm.pii_patterns import PATTERN_KINDS, passes_luhn, find_pattern_spans
from truecurve.llm.queries import pii_report

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"@.+- (é0a", "1.2", "256", "0000", "x.y", "+1 555", "4242" * 4]
        )
    )
)
def test_linear_scan_matches_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_luhn_checksum_and_long_character_runs():
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")
    assert find_pattern_spans("9" * 500_000 + ".1.1 " + "a" * 500_000 + "@") == []
    assert find_pattern_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2, 5])
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3))
    expected_labels = []
    expected_marginals = []
    expected_transition_counts = np.zeros((3, 3))
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(sequence_scores))))
        path_scores = sequence_scores[np.arange(len(sequence_scores)), paths].sum(1)
        path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        expected_labels += paths[path_scores.argmax()].tolist()
        expected_marginals += [np.bincount(labels, path_probs, 3) for labels in paths.T]
        for label_pairs in pairwise(paths.T):
            np.add.at(expected_transition_counts, label_pairs, path_probs)
    assert crf.viterbi(scores, transitions, lengths).tolist() == expected_labels
    layout = crf.StepMajorLayout(lengths)
    actual_marginals, actual_transition_counts = crf.marginals(
        scores[layout.tokens], transitions, layout
    )
    assert np.allclose(actual_marginals, np.array(expected_marginals)[layout.tokens])
    assert np.allclose(actual_transition_counts, expected_transition_counts)


def test_tagger_detects_held_out_spans(spark, tagger):
    held_out = generate_synthetic_examples(spark, rows=1000, seed=2).collect()
    predictions = tagger.tag(Texts.of([row.text for row in held_out]))
    actual = {(i, *span) for i, spans in enumerate(predictions) for span in spans}
    expected = {(i, *span) for i, row in enumerate(held_out) for span in row.spans}
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_redacts_handwritten_examples(spark, tagger):
    expected = {
        "Déjà vu 😀: ask Dr. Ada Quill, born 1971-03-09.": (
            "Déjà vu 😀: ask Dr. [NAME], born [BIRTH_DATE]."
        ),
        "They moved to 12 Larch Street in 2019.": "They moved to [ADDRESS] in 2019.",
        "Ring (202) 555-0143 or +1 (202) 555-0188 today": "Ring [PHONE] or [PHONE] today",
        "see <10.0.0.1@mail.example.com> from 192.0.2.7": "see <[EMAIL]> from [IP]",
        "number 078-05-1120 and password=3f9a1c77b2e4d05a6b": (
            "number [IDENTIFIER] and password=[SECRET]"
        ),
        "paid by 4242 4242 4242 4242 or 4242424242424241": "paid by [CARD] or [CARD]",
    }
    non_pii_texts = [
        "The Apache License, Version 2.0 came out on 2004-01-21 and has 1,581 words in New York.",
        "So it is. Yes. Then Again. Look and at at that",
    ]
    expected |= dict(zip(non_pii_texts, non_pii_texts))
    actual = dict(
        redact_pii(make_documents_df(spark, list(expected)), tagger).collect()
    )
    assert actual == dict(enumerate(expected.values()))


def test_report_includes_regex_matches_without_flagging_clean_documents(
    spark, sample_dir, sample_texts
):
    report = pii_report(spark, sample_dir).collect()
    assert len(report) == len(sample_texts)
    for doc_id, *counts, digest, reported_spans in report:
        spans = reference_pii_spans(sample_texts[doc_id])
        entries = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(reported_spans.split(","))
        assert not reported_spans or re.search("[0-9]|[A-Z]{20}", sample_texts[doc_id])


def test_handles_edge_case_rows_and_column_name_conflicts(shuffling_spark, tagger):
    long_text = random_text(1, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"{long_text} a@b.cd"),
        (50, "1.2.3.4"),
        (50, "1.2.3.4"),
    ]
    docs = make_documents_df(
        shuffling_spark, rows, spans="s", had_text="h", redacted="r", n_chars="0"
    )
    spans_df = find_pii(docs, tagger).selectExpr("doc_id", "inline(spans)")
    email_span = None, "email", len(long_text) + 1, len(long_text) + 7
    assert count_rows(spans_df, "*") == {email_span: 1, (50, "ip", 0, 7): 2}
    redacted_df = redact_pii(docs, tagger)
    assert redacted_df.columns == docs.columns
    assert count_rows(redacted_df, "text", "n_chars", "redacted") == Counter(
        (text, None if text is None else len(text), "r")
        for text in [*EDGE_CASE_TEXTS, f"{long_text} [EMAIL]", "[IP]", "[IP]"]
    )
    assert find_pii(make_documents_df(shuffling_spark, []), tagger).isEmpty()


@pytest.mark.parametrize("rows", [[], [(None, None), ("a b", [None, (None, 0, 1)])]])
def test_redacts_only_regex_matches_without_labelled_spans(spark, rows):
    untrained_tagger = train_tagger(
        spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")
    )
    redacted_df = redact_pii(
        make_documents_df(spark, ["Dr. Ada Quill, a@b.cd"]), untrained_tagger
    )
    assert redacted_df.first().text == "Dr. Ada Quill, [EMAIL]"
