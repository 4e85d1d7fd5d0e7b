from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_documents_df,
    random_text,
    split_words,
)
from truecurve.llm import fingerprints
from truecurve.llm.fingerprints import fingerprint, estimate_similarity


def generalised_jaccard(text_a, text_b):
    a, b = (Counter(split_words(text.lower())) for text in (text_a, text_b))
    return (a & b).total() / (a | b).total()


def test_sample_collision_rate_matches_generalised_jaccard(spark):
    pairs = [
        ("a " * 10, "a " * 30),
        ("a " * 50 + "b", "a " + "b " * 50),
        ("a a a b c", "A b b d"),
        ("x y", "z"),
        ("same words", "WORDS\nsame"),
        (random_text(1, 400, vocabulary=30), random_text(2, 700, vocabulary=30)),
        (random_text(3, 300), random_text(3, 150) + " " + random_text(4, 150)),
    ]
    fingerprints_df = fingerprint(
        make_documents_df(spark, [text for pair in pairs for text in pair]),
        samples=4000,
    )
    grouped_by_pair = fingerprints_df.groupBy(floor(col("doc_id") / 2))
    actual = dict(
        grouped_by_pair.agg(
            estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
        ).collect()
    )
    expected = {i: generalised_jaccard(*pair) for i, pair in enumerate(pairs)}
    assert actual == pytest.approx(expected, abs=0.025)
    assert (actual[3], actual[4]) == (0, 1)


def test_candidate_pruning_does_not_change_fingerprints(spark, monkeypatch):
    docs = make_documents_df(
        spark, [random_text(seed, 40 * seed, vocabulary=500) for seed in range(40)]
    )
    with_pruning = count_rows(fingerprint(docs), "*")
    monkeypatch.setattr(fingerprints, "_HOPELESS", 1e12)
    assert count_rows(fingerprint(docs), "*") == with_pruning


def test_handles_edge_case_rows(shuffling_spark):
    long_text = random_text(1, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (51, long_text + " end" * 60_000),
    ]
    rows += [(None, "x"), (4, "x")]
    docs = make_documents_df(
        shuffling_spark, rows, key="k", row="r", sample="s", fingerprint="f"
    )
    actual = count_rows(fingerprint(docs), "doc_id", "fingerprint")
    signatures = dict(actual.keys())
    assert actual.total() == len(rows) and {
        len(signature) for signature in signatures.values()
    } == {64 * 7}
    assert (
        signatures[0]
        == signatures[1]
        == signatures[2]
        != signatures[4]
        == signatures[None]
    )
    assert signatures[50] != signatures[51]
    assert fingerprint(make_documents_df(shuffling_spark, [])).isEmpty()
