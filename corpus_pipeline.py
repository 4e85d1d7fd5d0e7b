"""Preprocess a table of raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is checkpointed to shared storage
and read back, so losing an executor recomputes part of one stage and never the earlier stages.

    python corpus_pipeline.py DATA_DIR WORK_DIR OUTPUT_DIR
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession

from truecurve.llm.corpus import read_table
from truecurve.llm.near_duplicates import drop_near_duplicates
from truecurve.llm.packing import pack_documents, build_padded_sequences
from truecurve.llm.pii import redact_pii, train_tagger
from truecurve.llm.pii_examples import generate_synthetic_examples
from truecurve.llm.quality import filter_by_quality
from truecurve.llm.repeats import remove_repeats
from truecurve.llm.word_encoder import vocabulary_file
from truecurve.session import build_session, new_scratch_path, temporary_results
from truecurve.sources.paths import qualify_path
from truecurve.sources.tables import Table

# Roughly 50 tokens. Almost every 50-word passage is at least this long.
PASSAGE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. See :func:`filter_by_quality`."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. See :func:`drop_near_duplicates`."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages without dropping rows. See :func:`remove_repeats`."""
    return remove_repeats(docs, PASSAGE_BYTES)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders without dropping rows. See :func:`redact_pii`."""
    return redact_pii(docs, train_tagger(generate_synthetic_examples(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into 1,024-token sequences. See :func:`pack_documents`."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Stage outputs are checkpointed in ``work_dir``, which defaults to a new directory in shared
    storage. Rerunning with the same two directories resumes after the last completed stage, so use
    a new ``work_dir`` if the input tables change. A stage's intermediate tables are deleted as soon
    as its output is written.
    """
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    source_path_hash = hashlib.sha256(qualify_path(spark, sf_dir).encode()).hexdigest()[
        :16
    ]
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        checkpoint = Table(spark, f"{work_dir}/{source_path_hash}/{stage_name}")
        if not checkpoint.commits():
            with temporary_results(spark):
                checkpoint.replace(stage(spark, docs, sf_dir))
        docs = checkpoint.read()
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the padded sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "work_dir", help="keeps each stage's result, for a stopped run to go on"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    pieces_df = run(build_session(), args.data_dir, args.work_dir)
    build_padded_sequences(pieces_df).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
