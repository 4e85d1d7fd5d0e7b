import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_documents_df,
    random_text,
)
from truecurve.llm.packing import (
    Piece,
    pack_harmonic,
    pack_documents,
    build_padded_sequences,
    piece_lengths,
)
from truecurve.llm.queries import packing_plan
from truecurve.llm.word_encoder import vocabulary_file

VOCABULARY = "byte_bpe_50k.json"


@cache
def tokenizer():
    return Tokenizer.from_file(vocabulary_file(VOCABULARY))


def encode_with_eos(text):
    return np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return list(token_counts.values())


@pytest.mark.parametrize("capacity", [1024, 100])
def test_documents_can_be_reconstructed_from_pieces(shuffling_spark, capacity):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        *(random_text(n, 7 * n) for n in range(60)),
    ]
    docs = make_documents_df(shuffling_spark, texts)
    pieces = pack_documents(docs, vocabulary_file(VOCABULARY), capacity).collect()
    assert max(sequence_lengths(pieces)) <= capacity
    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(reconstructed[piece.doc_id]),
            len(piece.ids),
        )
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {
        doc_id: encode_with_eos(text).tobytes() for doc_id, text in enumerate(texts)
    }


def test_sample_packing_plan_matches_tokenizer_with_minimal_padding(
    spark, sample_dir, sample_texts
):
    ids_by_doc = {
        doc_id: encode_with_eos(text) for doc_id, text in sample_texts.items()
    }
    pieces = packing_plan(spark, sample_dir).collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.99 * 1024 * len(lengths)
    )


def test_completed_sequence_piece_count_matches_size_class():
    lengths = [51, 34, 100, 30, 50, 26, 33, 10, 45]
    sequences = pack_harmonic((Piece(0, 0, n, n, b"") for n in lengths), 100)
    actual = [[piece.length for piece in pieces] for pieces in sequences]
    assert actual == [[51], [100], [34, 50], [30, 26, 33], [45, 10]]


def test_slack_controls_whether_remainder_is_split():
    assert list(piece_lengths(1724, 1024, 1.0)) == [1024, 700]
    assert list(piece_lengths(1724, 1024, 0.1)) == [1024, 512, 188]


def test_packs_all_edge_case_rows(spark):
    docs = make_documents_df(
        spark, [(None, "a b"), (1, None), (1, None)], start="s", ids="i", length="n"
    )
    pieces_df = pack_documents(docs, vocabulary_file(VOCABULARY))
    assert count_rows(pieces_df, "doc_id", "start", "length") == {
        (None, 0, 3): 1,
        (1, 0, 1): 2,
    }
    assert pack_documents(
        make_documents_df(spark, []), vocabulary_file(VOCABULARY)
    ).isEmpty()


def test_sequence_ids_remain_unique_after_coalesce(spark):
    pieces_df = pack_documents(
        make_documents_df(spark, ["a b"] * 9, partitions=3), vocabulary_file(VOCABULARY)
    )
    assert sum(sequence_lengths(pieces_df.coalesce(1).collect())) == 27


def test_padded_sequences_preserve_piece_order(spark):
    rows = [
        (None, None),
        *((doc_id, random_text(doc_id, 5 * doc_id)) for doc_id in range(20)),
    ]
    pieces_df = pack_documents(
        make_documents_df(spark, rows), vocabulary_file(VOCABULARY), capacity=50
    )
    expected = defaultdict(list)
    for piece in pieces_df.collect():
        expected[piece.sequence_id].append(piece)
    for row in build_padded_sequences(
        pieces_df.repartition(5), capacity=50, pad_id=258
    ).collect():
        sequence_pieces = expected.pop(row.sequence_id)
        assert list(zip(row.doc_ids, row.lengths)) == [
            (p.doc_id, p.length) for p in sequence_pieces
        ]
        padding = np.full(50 - row.n_tokens, 258, "<u4").tobytes()
        assert row.ids == b"".join(piece.ids for piece in sequence_pieces) + padding
    assert not expected
    assert build_padded_sequences(pieces_df.filter("false")).isEmpty()
    with pytest.raises(SparkRuntimeException, match="more than 10 tokens"):
        build_padded_sequences(pieces_df, capacity=10).collect()
