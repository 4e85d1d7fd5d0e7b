"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa

# Texts that tend to break tokenizers, offset calculations and regexes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r",
    "x",
    "  two  spaces   before and after  ",
    "line one\n\n  line two\r\nit's DONE; we'll see 12345 3.14",
    "naïve café e\u0301 \u0301 ΟΔΟΣ İstanbul ß ﬁ 日本語の文 😀👍🏽",
    "no\u00a0 break\u2003 wide\u3000 \u0085 next\u2028 \x1c \x1f unit\x00nul \x7f ▁mark ▁▁",
    "<|endoftext|> a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x0A>",
    "a" * 3000,
    " " * 700,
]


def random_text(seed, num_words, vocabulary=5000):
    """Generate random space-separated words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_random_word(rng.randrange(vocabulary)) for _ in range(num_words))


def _random_word(word_id):
    rng = random.Random(word_id)
    return "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(30):x}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, rows, partitions=3, **extra_columns):
    """Build a DataFrame from (doc_id, text) pairs or texts numbered from 0, plus extra columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    for name, value in extra_columns.items():
        column_values = value if isinstance(value, list) else [value] * len(rows)
        columns[name] = pa.array(column_values, pa.string())
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def count_rows(rows, *columns):
    """Count the occurrences of each distinct tuple of values in the given columns."""
    return Counter(tuple(row) for row in rows.select(*columns).collect())


def run_duckdb_query(sql, **tables):
    """Run a DuckDB query over the given DataFrames and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table().to_pylist()
