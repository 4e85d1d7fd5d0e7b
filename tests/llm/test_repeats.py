import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_documents_df,
    replace_random_words,
    random_text,
)
from truecurve.llm.arrays import Texts
from truecurve.llm.queries import repeat_report
from truecurve.llm.repeats import cut_repeats, remove_repeats
from truecurve.llm.run_length_index import RunLengthIndex

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes)


def brute_force_remove_repeats(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    hashes = [
        [hash(t[i : i + min_length]) for i in range(len(t) - min_length + 1)]
        for _, t in texts
    ]
    counts = Counter(window_hash for doc_hashes in hashes for window_hash in doc_hashes)
    for (doc_id, text), doc_hashes in zip(texts, hashes):
        removal_mask = np.zeros(len(text), bool)
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[i : i + min_length] = True
        num_spans = (np.diff(removal_mask.astype(int), prepend=0) == 1).sum()
        yield doc_id, len(text), removal_mask.sum(), num_spans, np.frombuffer(
            text, "u1"
        )[~removal_mask].tobytes()


def make_repetitive_corpus():
    passage = random_text(1, 150)
    line = random_text(2, 40)
    base_text = random_text(3, 600)
    texts = [
        f"{random_text(10 + n, 3 * n)} {passage} {random_text(50 + n, 70)}"
        for n in range(25)
    ]
    texts += [
        f"{random_text(100 + n, 60)}\n{line}\n{random_text(150 + n % 20, 60)}"
        for n in range(25)
    ]
    texts += [
        base_text,
        base_text,
        *(replace_random_words(base_text, seed, 6) for seed in range(8)),
    ]
    texts += [
        random_text(4, 100) * 2,
        "ab" * 200,
        "cd" * 201,
        "b" * 400,
        "c" * 401,
        random_text(5, 25) * 5,
    ]
    return [*texts, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("length", [400, 60, 5])
def test_repeat_removal_matches_brute_force(spark, length):
    texts = make_repetitive_corpus()
    result_df = cut_repeats(make_documents_df(spark, texts), length)
    assert count_rows(result_df, *RESULT_COLUMNS) == Counter(
        brute_force_remove_repeats(enumerate(texts), length)
    )


def test_splitting_skewed_anchors_preserves_all_matches(shuffling_spark):
    texts = make_repetitive_corpus()
    result_df = cut_repeats(make_documents_df(shuffling_spark, texts), shard_bytes=1500)
    assert count_rows(result_df, *RESULT_COLUMNS) == Counter(
        brute_force_remove_repeats(enumerate(texts), 400)
    )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    reference_rows = brute_force_remove_repeats(sample_texts.items(), 400)
    repeated_bytes = {
        doc_id: size
        for doc_id, _, size, *_ in brute_force_remove_repeats(sample_texts.items(), 200)
    }
    expected = Counter(
        (
            doc_id,
            *counts,
            hashlib.sha256(retained_bytes).hexdigest(),
            repeated_bytes[doc_id],
        )
        for doc_id, *counts, retained_bytes in reference_rows
    )
    assert count_rows(repeat_report(spark, sample_dir), "*") == expected


def test_repeats_below_min_length_are_counted_but_not_removed(shuffling_spark):
    passage = " ".join(f"w{n:03}" for n in range(51))
    rows = [
        (-1, f"<{passage}>"),
        (-2, f"[{passage}]"),
        *[(None, random_text(6, 100))] * 2,
    ]
    rows += enumerate(make_repetitive_corpus())
    docs = make_documents_df(shuffling_spark, rows, n_repeated="n")
    actual = count_rows(
        cut_repeats(docs, shard_bytes=1500, count_from=200),
        *RESULT_COLUMNS,
        "n_repeated",
    )
    expected = zip(
        brute_force_remove_repeats(rows, 400), brute_force_remove_repeats(rows, 200)
    )
    assert actual == Counter((*row, size) for row, (_, _, size, *_) in expected)
    assert (-1, 256, 0, 0, f"<{passage}>".encode(), 254) in actual


def test_rejects_count_from_above_min_length(spark):
    assert cut_repeats(make_documents_df(spark, []), count_from=400).isEmpty()
    with pytest.raises(ValueError, match="count_from"):
        cut_repeats(make_documents_df(spark, []), count_from=401)


def test_min_length_is_exact_in_long_texts_and_respects_document_boundaries(spark):
    rng = random.Random(1)
    long_text = "".join(rng.choices("abcdefgh", k=600_000))
    rows = [
        (0, long_text),
        (1, f"<{long_text[131_000:131_400]}>"),
        (2, f"<{long_text[5000:5399]}>"),
    ]
    rows += [
        (3, long_text[9000:9300]),
        (4, long_text[9300:9600]),
        (5, long_text[-400:]),
    ]
    result_df = cut_repeats(
        make_documents_df(spark, rows, partitions=1).sortWithinPartitions("doc_id")
    )
    assert sorted(count_rows(result_df, "doc_id", "n_removed")) == list(
        enumerate([800, 400, 0, 0, 0, 400])
    )


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    a, b = random_text(1, 100), random_text(2, 100)
    rows = [(1, a), (1, a), (1, b), (None, None)]
    rows += [(None, "è" + random_text(3, 99)), (2, "Ĩ" + random_text(3, 99))]
    docs = make_documents_df(
        spark, rows, kept="k", key="k", carried="c", n_bytes="n", n_chars="0"
    )
    assert count_rows(cut_repeats(docs), *RESULT_COLUMNS) == Counter(
        brute_force_remove_repeats(rows, 400)
    )
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_rows(deduplicated_df, "doc_id", "text", "n_chars", "kept") == Counter(
        (doc_id, text, None if text is None else len(text), "k")
        for doc_id, text in [
            (1, ""),
            (1, ""),
            (1, b),
            (None, None),
            (None, ""),
            (2, ""),
        ]
    )


def test_empty_input_returns_empty_result(spark):
    assert cut_repeats(make_documents_df(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=6))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    suffixes = [string[i:] for string in strings for i in range(len(string))]
    expected = [
        max(
            [
                0,
                *(
                    len(commonprefix([suffix, other]))
                    for other in suffixes[:i] + suffixes[i + 1 :]
                ),
            ]
        )
        for i, suffix in enumerate(suffixes)
    ]
    actual = RunLengthIndex(Texts.of(strings), 12).matching_statistics()
    assert actual.tolist() == [min(12, length) for length in expected]


def test_duplicate_texts_add_few_index_runs():
    single_copy_runs, many_copies_runs = (
        RunLengthIndex(Texts.of([random_text(1, 300)] * n), 400).runs for n in (1, 100)
    )
    assert many_copies_runs < single_copy_runs + 100
