import hashlib
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_documents_df,
    random_text,
)
from truecurve.llm import bpe
from truecurve.llm.arrays import Texts
from truecurve.llm.queries import bpe_round_trip, token_count_report
from truecurve.llm.token_counts import TokenCounter, count_tokens
from truecurve.llm.word_encoder import WordCache, vocabulary_file

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

FRAGMENTS = [
    *" \n\t\r\u00a0\u0085\u2003\u3000\u0301\x1f▁'.Σé1",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
    ).map("".join),
    min_size=1,
    max_size=4,
)


@cache
def loaded(loader, name):
    return loader(vocabulary_file(name))


def reference_round_trip(name, text):
    tokenizer = loaded(Tokenizer.from_file, name)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def reference_token_count(text):
    return len(loaded(SentencePieceProcessor, PIECES).encode(text or ""))


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS, chunk_bytes=st.sampled_from([2, 8, 32]))
def test_chunked_encoding_matches_reference_tokenizer(name, texts, chunk_bytes):
    codec = loaded(bpe.ChunkCodec, name)
    ids = codec.encode_chunked(Texts.of(texts), {}, chunk_bytes)
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [reference_round_trip(name, text) for text in texts]


def test_reencodes_chunk_on_boundary_mismatch():
    texts = Texts.of([random_text(1, 500)])
    chunks = Texts(texts.data, bpe.chunk_boundaries(texts, 128)).to_arrow().to_pylist()
    corrupt_cache = {
        xxh3_128_digest(chunk): bytes(40) for chunk in chunks[1:] if chunk[:1].isalpha()
    }
    ids = loaded(bpe.ChunkCodec, WORDS).encode_chunked(texts, corrupt_cache, 128)
    assert corrupt_cache and ids.to_pylist() == [
        reference_round_trip(WORDS, b"".join(chunks).decode())[0]
    ]


def test_shared_passage_is_encoded_once_within_cache_budget(spark):
    passage = random_text(1, 3000)
    docs = make_documents_df(
        spark, [f"{random_text(10 + n, 31 * n)} {passage}" for n in range(5)]
    )
    codec = spark.sparkContext.broadcast(loaded(bpe.ChunkCodec, WORDS))
    full, partial, empty = (
        bpe.shared_chunk_ids(docs, codec, 256, budget) for budget in (10**6, 5000, 0)
    )
    num_tokens = len(reference_round_trip(WORDS, passage)[0])
    assert 0.9 * num_tokens < sum(map(len, full.values())) / 4 < 1.1 * num_tokens
    assert len(empty) == 0 < len(partial) < len(full) / 2


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encode_and_decode_handle_edge_cases(shuffling_spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 50_000),
        random_text(2, 900),
        "also " + random_text(2, 900),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (1, random_text(2, 900)),
        (1, random_text(2, 900)),
    ]
    docs = make_documents_df(
        shuffling_spark, rows, ids="i", owner="o", source_text="s", decoded="d"
    )
    encoded = bpe.encode(docs, vocabulary_file(name), chunk_bytes=64)
    assert encoded.columns == ["doc_id", "owner", "source_text", "decoded", "ids"]
    expected = [(doc_id, *reference_round_trip(name, text)) for doc_id, text in rows]
    actual = Counter((row.doc_id, *row.ids) for row in encoded.collect())
    assert actual == Counter((doc_id, *ids) for doc_id, ids, _ in expected)
    decoded = bpe.decode(encoded, vocabulary_file(name))
    assert count_rows(decoded, "doc_id", "decoded") == Counter(
        (doc_id, text) for doc_id, _, text in expected
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([320, None, -5, 10**7, 320],)], "ids array<int>"
    )
    assert count_rows(bpe.decode(df, vocabulary_file(WORDS)), "*") == {
        ("",): 1,
        ("a</w> a</w>",): 1,
    }


def test_round_trip_report_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    def summarize_round_trip(ids, decoded):
        texts = " ".join(map(str, ids)), decoded
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    assert count_rows(bpe_round_trip(spark, sample_dir), "*") == Counter(
        (doc_id, *summarize_round_trip(*reference_round_trip(WORDS, text)))
        for doc_id, text in sample_texts.items()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_fast_path_counts_match_sentencepiece(texts):
    counts, _ = loaded(TokenCounter, PIECES).count(Texts.of(texts))
    assert counts.tolist() == [reference_token_count(text) for text in texts]


def test_common_words_use_fast_path():
    texts = Texts.of(["the old house", "the zqxj house"])
    token_counts, whole_word_counts = loaded(TokenCounter, PIECES).count(texts)
    assert (
        whole_word_counts.tolist() == [3, 2] and token_counts[0] == 3 < token_counts[1]
    )


def test_count_tokens_handles_edge_cases(shuffling_spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 50_000)]),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = make_documents_df(shuffling_spark, rows, N_Tokens="n", source_text="s")
    assert count_rows(
        count_tokens(docs, vocabulary_file(PIECES)).drop("n_whole_tokens"), "*"
    ) == Counter(
        (doc_id, "s", len((text or "").encode()), reference_token_count(text))
        for doc_id, text in rows
    )


def test_token_count_report_matches_sentencepiece(spark, sample_dir, sample_texts):
    counts = {
        doc_id: reference_token_count(text) for doc_id, text in sample_texts.items()
    }
    actual = count_rows(
        token_count_report(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == Counter(
        (doc_id, count, count > 4096) for doc_id, count in counts.items()
    )


def test_encode_and_count_tokens_handle_empty_input(spark):
    assert bpe.encode(make_documents_df(spark, []), vocabulary_file(WORDS)).isEmpty()
    assert count_tokens(make_documents_df(spark, []), vocabulary_file(PIECES)).isEmpty()


def test_word_cache_retains_recently_used_words_and_evicts_others():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return [len(word) for word in words]

    word_cache = WordCache(compute_lengths, capacity=1)
    for rare_word in (b"a", b"b", b"c", b"a"):
        assert word_cache.lookup([b"often", rare_word]) == [5, 1]
    assert cache_misses == [b"often", b"a", b"b", b"c", b"a"]
