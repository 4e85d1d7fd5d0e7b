import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length, raise_error, upper
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from truecurve.llm.fingerprints import fingerprint
from truecurve.llm.quality import compute_quality_metrics
from truecurve.llm.sharding import assign_shards
from truecurve.llm.word_encoder import vocabulary_file


def write_data_dir(spark, data_dir, rows, labels):
    conflicting_columns = dict.fromkeys(
        ["key", "kept", "ids", "start", "spans", "a.b"], "x"
    )
    docs = make_documents_df(spark, rows, lang="en", source=None, **conflicting_columns)
    tables = {
        "documents": docs.withColumn("n_chars", length("text").cast("long")),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def decode_packed_documents(pieces_df):
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    ids_by_doc = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: random_text(doc_id, 200) for doc_id in range(60)}
    clean_texts |= {None: random_text(98, 50), 99: random_text(99, 30_000)}
    passage = random_text(100, 90)
    prefix = random_text(101, 80)
    suffix = random_text(102, 80)
    # The email address is fictitious.
    dirty_texts = {
        100: random_text(103, 100).upper().replace(" ", "!! "),
        101: random_text(104, 100).upper().replace(" ", "!! "),
        102: clean_texts[1],
        103: replace_random_words(clean_texts[2], 1, 2),
        104: f"{prefix}:{passage}",
        105: f"{passage};{suffix}",
        106: f"{random_text(105, 40)} ada@example.com wrote",
    }
    rows = [
        *clean_texts.items(),
        (3, clean_texts[3]),
        *dirty_texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    labels = [*((doc_id, 1) for doc_id in range(60)), (100, 0), (None, None)]
    actual = decode_packed_documents(
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows, labels))
    )
    modified_texts = {
        104: f"{prefix}:",
        105: f";{suffix}",
        106: f"{random_text(105, 40)} [EMAIL] wrote",
    }
    assert actual == clean_texts | modified_texts


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None), (1, "")]])
def test_stages_handle_empty_input_and_preserve_schema(spark, tmp_path, rows):
    data_dir = write_data_dir(spark, tmp_path, rows, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert [len(result.collect()) for result in results] == (
        [0, 2, 3, 3, 3] if rows else [0] * 5
    )


def test_quality_sharding_and_fingerprints_avoid_python_udfs_and_cross_joins(
    spark, capsys
):
    docs = make_documents_df(spark, ["some words"], lang="en")
    for result in (
        compute_quality_metrics(docs),
        assign_shards(docs, 2),
        fingerprint(docs),
    ):
        result.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def uppercase_stage(spark, docs, data_dir):
        stage_calls.append(data_dir)
        return docs.withColumn("text", upper("text"))

    def failing_stage(spark, docs, data_dir):
        return docs.withColumn("text", raise_error("stopped").cast("string"))

    data_dir, other_data_dir = (
        write_data_dir(spark, tmp_path / text, [(1, text)], []) for text in "ab"
    )
    work_dir = str(tmp_path / "work")
    output_dir = str(tmp_path / "output")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("shout", uppercase_stage), ("packing", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    corpus_pipeline.STAGES[1] = "packing", corpus_pipeline.pack_sequences
    corpus_pipeline.main([data_dir, work_dir, output_dir])
    (sequence,) = spark.read.parquet(output_dir).collect()
    assert (sequence.doc_ids, sequence.n_tokens, len(sequence.ids)) == (
        [1],
        2,
        4 * 1024,
    )
    assert decode_packed_documents(
        corpus_pipeline.run(spark, other_data_dir, work_dir)
    ) == {1: "B"}
    assert decode_packed_documents(corpus_pipeline.run(spark, data_dir, work_dir)) == {
        1: "A"
    }
    assert stage_calls == [data_dir, other_data_dir]
