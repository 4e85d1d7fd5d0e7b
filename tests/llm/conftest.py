import pytest

from truecurve.llm.corpus import BROADCAST_ROWS_SETTING, read_table


@pytest.fixture
def shuffling_spark(sliced_spark):
    """Return a session that forces large-corpus code paths: no broadcasts, small Arrow batches."""
    sliced_spark.conf.set(BROADCAST_ROWS_SETTING, "-1")
    sliced_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return sliced_spark


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    return dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
