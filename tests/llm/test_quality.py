import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_documents_df,
    random_text,
    split_words,
)
from truecurve.llm.corpus import BROADCAST_ROWS_SETTING, read_table
from truecurve.llm.quality import (
    BASE_COUNTS,
    evaluate_quality,
    filter_by_quality,
    max_allowed_rejections,
)
from truecurve.llm.queries import quality_report


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def text_with_symbols(seed, num_symbols):
    return random_text(seed, 100) + "#" * num_symbols


def test_base_counts_match_python_reference(spark):
    ngram = random_text(1, 8)
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "x\n \n \nx\nx\r\n#*$%&|<>!"]
    texts += [random_text(2, 19), random_text(2, 20)]
    texts += [f"{ngram} {random_text(3, gap)}\n{ngram}" for gap in (0, 37, 38, 60_000)]
    texts += [
        f"{random_text(4, 15)} {random_text(5, gap)} {random_text(4, 15)}"
        for gap in (69, 70)
    ]
    evaluated_df = evaluate_quality(
        make_documents_df(spark, texts, lang="en"), labels(spark)
    )
    assert count_rows(
        evaluated_df, "doc_id", *BASE_COUNTS, "base_failed", "kept"
    ) == Counter(
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text in enumerate(texts)
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir, sample_texts):
    actual = count_rows(
        quality_report(spark, sample_dir), "doc_id", *BASE_COUNTS, "base_failed"
    )
    assert actual == Counter(
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in sample_texts.items()
    )


def test_error_rates_are_low_on_held_out_documents(spark, large_sample_dir):
    docs, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    calibration_df, held_out_df = labels_df.randomSplit([0.6, 0.4], seed=1)
    evaluated_df = (
        evaluate_quality(docs, calibration_df)
        .filter("NOT base_failed")
        .join(held_out_df, "doc_id")
    )
    confusion_matrix = count_rows(evaluated_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


@pytest.mark.parametrize("chance", [0.1, 0.001])
def test_binomial_bound_is_exact(spark, chance):
    def compute_exact_bound(n, rate=Fraction(1, 20)):
        cdf = 0
        for k in range(n + 1):
            cdf += math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
            if cdf > chance:
                return k - 1 if k else None

    sizes = [1, 44, 45, 134, 135, 500, 6000]
    strata_df = spark.createDataFrame([(n, n) for n in sizes], "id long, good long")
    bounds_df = max_allowed_rejections(strata_df, 0.05, chance)
    assert dict(bounds_df.collect()) == {n: compute_exact_bound(n) for n in sizes}


def test_cutoffs_are_calibrated_per_stratum(shuffling_spark):
    """60 positive labels are enough to calibrate a cutoff with one stratum, but not with four."""
    strata = {
        "plain": [(0, 1)] * 100 + [(40, 0)] * 20,
        None: [(40, 1)] * 100 + [(400, 0)] * 20,
        "scarce": [(0, 1)] * 60 + [(40, 0)] * 20,
        "mixed": [(0, 1)] * 90 + [(40, 1)] * 10 + [(40, 0)] * 50,
    }
    rows = [(name, *case) for name, cases in strata.items() for case in cases]
    texts = [
        text_with_symbols(doc_id, num_symbols)
        for doc_id, (_, num_symbols, _) in enumerate(rows)
    ]
    docs = make_documents_df(shuffling_spark, texts, lang=[row[0] for row in rows])
    evaluated_df = evaluate_quality(
        docs, labels(shuffling_spark, enumerate(row[2] for row in rows))
    )
    rejected_counts = count_rows(
        evaluated_df.filter("NOT kept"), "stratum", "n_symbols", "worst_rule"
    )
    assert rejected_counts == {("plain", 40, "symbols"): 20, (None, 400, "symbols"): 20}


def test_handles_edge_case_rows_labels_and_column_name_conflicts(spark):
    good_text = random_text(1, 50)
    noisy_text = text_with_symbols(2, 500)
    rows = [(1, good_text)] * 100 + [
        (1, "too short"),
        (None, good_text),
        (None, None),
        (2, noisy_text),
    ]
    docs = make_documents_df(
        spark, rows, lang=None, key="k", kept="k", id="i", stratum="s", n_words="n"
    )
    labels_df = labels(
        spark, [(1, 1)] * 100 + [(1, 0), (1, None), (None, 0), (2, 0), (99, 1)]
    )
    filtered_df = filter_by_quality(docs, labels_df)
    assert filtered_df.columns == docs.columns
    assert count_rows(filtered_df, "doc_id", "text") == {
        (1, good_text): 100,
        (None, good_text): 1,
        (2, noisy_text): 1,
    }
    assert filter_by_quality(
        make_documents_df(spark, [], lang="en"), labels_df
    ).isEmpty()


@pytest.mark.parametrize("limit", [0, 4], ids=["no bitmap", "crowded bitmap"])
def test_calibrated_cutoff_applies_to_unlabelled_documents(sliced_spark, limit):
    sliced_spark.conf.set(BROADCAST_ROWS_SETTING, limit)
    texts = [
        text_with_symbols(doc_id, 0 if doc_id % 5 else 40) for doc_id in range(300)
    ]
    docs = make_documents_df(
        sliced_spark, [*texts, None], lang="en", row="r", cutoff="c", **{"a.b": "x"}
    )
    labels_df = labels(
        sliced_spark, ((doc_id, min(1, doc_id % 5)) for doc_id in range(100))
    )
    filtered_df = filter_by_quality(
        docs, labels_df.withColumn("doc_id", labels_df["doc_id"].cast("int"))
    )
    assert filtered_df.dtypes == docs.dtypes
    assert count_rows(filtered_df, "*") == count_rows(
        docs.filter("doc_id % 5 > 0"), "*"
    )


def test_text_is_not_shuffled_when_rejected_rows_exceed_broadcast_limit(
    sliced_spark, tmp_path, capsys
):
    sliced_spark.conf.set(BROADCAST_ROWS_SETTING, 4)
    path = str(tmp_path / "documents")
    make_documents_df(
        sliced_spark, [random_text(0, 50), *["short"] * 300], lang="en"
    ).write.parquet(path)
    filtered_df = filter_by_quality(
        sliced_spark.read.parquet(path), labels(sliced_spark, [(0, 1)])
    )
    filtered_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert exchange_inputs and not re.search("text#|row#", " ".join(exchange_inputs))
    assert count_rows(filtered_df, "doc_id") == {(0,): 1}
