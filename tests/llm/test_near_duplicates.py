import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_documents_df,
    replace_random_words,
    random_text,
)
from truecurve.llm import near_duplicates
from truecurve.llm.arrays import Texts
from truecurve.llm.components import connected_components
from truecurve.llm.linking import component_roots
from truecurve.llm.minhash import (
    SimilarityConfig,
    estimate_similarity,
    pairwise_hamming_distances,
)
from truecurve.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from truecurve.llm.queries import near_duplicate_report

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_duplicates(texts, width, percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 100 * n >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = reference_components(shingle_sets, edges)
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id in shingle_sets
    )


def make_near_duplicate_corpus():
    """Build texts with duplicates, near-threshold variants, chained edits and a shared passage."""
    base_text = random_text(1, 120)
    edit_chain = [random_text(2, 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = (
        [base_text] * 5
        + [base_text.upper(), base_text.replace(" ", "\n\t")]
        + edit_chain
    )
    texts += [replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(60)]
    texts += [
        replace_random_words(random_text(3, 100), seed, 1 + seed % 2)
        for seed in range(30)
    ]
    texts += [
        random_text(4, 80) + " " + random_text(100 + seed, 3 + seed)
        for seed in range(25)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two",
        "ONE  two",
        "one two one",
        "É é",
        "é é",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, width, percent):
    texts = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(width, percent)
    )
    assert count_rows(groups_df, *RESULT_COLUMNS) == brute_force_near_duplicates(
        dict(enumerate(texts)), width, percent
    )


def test_groups_exceeding_block_size_match_brute_force(shuffling_spark):
    texts = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(
        make_documents_df(shuffling_spark, texts), SimilarityConfig(3, 85), block=3
    )
    assert count_rows(groups_df, *RESULT_COLUMNS) == brute_force_near_duplicates(
        dict(enumerate(texts)), 3, 85
    )


def test_pages_sharing_a_template_are_not_probed_pairwise(spark, monkeypatch):
    """Each page is a near duplicate of the bare template (the last text) but of no other page."""
    texts = [
        *(f"{random_text(1, 200)} {random_text(10 + n, 25)}" for n in range(40)),
        random_text(1, 200),
    ]
    original_filter = near_duplicates._worth_probing
    captured_probes = []

    def capture_probes(members, similarity):
        captured_probes.append(original_filter(members, similarity))
        return captured_probes[-1]

    monkeypatch.setattr(near_duplicates, "_worth_probing", capture_probes)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(3, 85), block=4
    )
    assert count_rows(groups_df, "component_id") == {(0,): 41}
    assert [probes_df.count() for probes_df in captured_probes] == [1]


def test_report_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    report_df = near_duplicate_report(spark, sample_dir)
    assert count_rows(report_df, *RESULT_COLUMNS) == brute_force_near_duplicates(
        sample_texts, 3, 85
    )


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    shared_prefix = random_text(1, 40_000)
    texts = [
        make_numbered_text("a", 102),
        make_numbered_text("a", 87),
        make_numbered_text("b", 102),
        make_numbered_text("b", 86),
    ]
    texts += [
        shared_prefix + " " + random_text(2, 20_000),
        shared_prefix + " " + random_text(3, 20_000),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(3, 85)
    )
    assert sorted(count_rows(groups_df, "doc_id", "component_id")) == list(
        enumerate([0, 0, 2, 3, 4, 5])
    )


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (None, a),
        (7, a),
        (7, a),
        (7, b),
        (3, b),
        (None, c),
        (None, c),
        (9, None),
        (9, None),
    ]
    docs = make_documents_df(
        spark, rows, key="k", stays="s", node="n", n_shingles="x", count="c"
    )
    assert count_rows(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == {
        (None, 7, False): 1,
        (7, 7, True): 2,
        (7, 3, False): 1,
        (3, 3, True): 1,
        (None, None, True): 2,
        (9, 9, True): 2,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_rows(deduplicated_df, "doc_id", "text") == Counter(
        [(7, a), (3, b), (None, c), (9, None)]
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_odd_sketches_estimate_high_similarity_accurately():
    errors = []
    for seed in range(200):
        pair = [
            random_text(seed, 400),
            replace_random_words(random_text(seed, 400), seed, 1 + seed % 10),
        ]
        sketches = SimilarityConfig(3, 85).signatures(Texts.of(pair))[-1]
        a, b = (shingles(text, 3) for text in pair)
        errors.append(
            estimate_similarity(pairwise_hamming_distances(sketches, 1)[0, 1])
            - len(a & b) / len(a | b)
        )
    assert abs(np.mean(errors)) < 0.005 and np.std(errors) < 0.025


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1060), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, node) for node in range(2000, 2100)),
        (5, 5),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    labels = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert count_rows(components_df, "node", "root") == Counter(
        (n, r) for n, r in labels.items() if n != r
    )


@pytest.mark.parametrize("seed", range(20))
def test_component_roots_within_tile_match_reference(seed):
    adjacency = np.random.default_rng(seed).random((10 + seed, 40)) < 0.04
    labels = reference_components(range(40), np.argwhere(adjacency).tolist())
    assert component_roots(adjacency).tolist() == list(labels.values())
