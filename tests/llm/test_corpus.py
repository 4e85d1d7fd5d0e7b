import pytest
from pyspark.sql.functions import col

from tests.llm.support import count_rows, make_documents_df
from truecurve.llm.corpus import (
    BROADCAST_ROWS_SETTING,
    document_key,
    join_document_results,
    exclude_documents,
)
from truecurve.llm.ranges import find_range_index


@pytest.mark.parametrize(
    "limit", [0, 1, 1000], ids=["plain join", "crowded bitmap", "few keys"]
)
def test_document_joins_are_independent_of_broadcast_limit(sliced_spark, limit):
    sliced_spark.conf.set(BROADCAST_ROWS_SETTING, limit)
    rows = [(None if n % 7 == 0 else n % 50, str(n)) for n in range(120)]
    docs = make_documents_df(sliced_spark, rows, word="w", unwanted="u").withColumn(
        "key", document_key()
    )
    results_df = docs.filter("int(text) < 40").select("key", col("text").alias("found"))
    matched_texts, unmatched_texts = (
        [str(n) for n in numbers] for numbers in (range(40), range(40, 120))
    )
    expected_matches = {(text, text): 1 for text in matched_texts}
    assert (
        count_rows(
            join_document_results(docs, results_df, "key", keep_all=False),
            "text",
            "found",
        )
        == expected_matches
    )
    left_join_counts = count_rows(
        join_document_results(docs, results_df, "key", keep_all=True), "text", "found"
    )
    assert left_join_counts == expected_matches | {
        (text, None): 1 for text in unmatched_texts
    }
    unmatched_df = exclude_documents(docs, results_df, "key")
    assert count_rows(unmatched_df, "text", "unwanted") == {
        (text, "u"): 1 for text in unmatched_texts
    }


def test_range_bounds_are_parsed_once(spark, capsys):
    indexed_df = spark.range(4).select(
        find_range_index(col("id").cast("string"), ["1", "3"]).alias("at")
    )
    indexed_df.explain()
    assert "from_json" not in capsys.readouterr().out
    assert [row[0] for row in indexed_df.collect()] == [0, 0, 0, 1]
