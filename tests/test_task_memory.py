"""Task memory usage when deduplicating a large history to the latest version per key."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from truecurve.learning.outcome_forecast import FORECAST_INPUTS
from truecurve.models.incremental import (
    apply_new_versions,
    merge_latest,
    refresh_models,
)
from truecurve.models.marts import read_details
from truecurve.models.staging import VERSION_ORDER, staging_sql, stg_markets
from truecurve.plans.repairs import withdraw
from truecurve.schemas import FEEDS, MARKETS
from truecurve.sources.inputs import read_raw
from truecurve.sources.warehouse import Warehouse
from truecurve.streaming.live_marts import stream_calibration_buckets

# Expect one sort on each side of the shuffle, neither with extra columns.
SORTS_OF_KEY_AND_TEXT = [set(), set()]


@pytest.fixture
def sorts_of(capsys):
    """Return a helper listing each market JSON sort's columns, minus the key and version order."""

    def get_extra_sort_columns(df):
        df.explain("formatted")
        inputs = re.findall(
            r"\) Sort\b.*\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        sort_columns = [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
        json_sorts = (
            columns for columns in sort_columns if {MARKETS.key, "raw_json"} <= columns
        )
        return [columns - {MARKETS.key, *VERSION_ORDER} for columns in json_sorts]

    return get_extra_sort_columns


@pytest.fixture
def written_sorts(monkeypatch, sorts_of):
    """Record the extra sort columns for each Parquet write of typed markets with raw JSON."""
    recorded_sorts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if {"last_price", "raw_json"} <= set(writer._df.columns):
            recorded_sorts.append(sorts_of(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded_sorts


@pytest.fixture
def history(spark, tmp_path, messy_dir):
    return Warehouse(spark, str(tmp_path / "warehouse"), messy_dir, schema=None)


def test_published_staging_view_sorts_no_parsed_fields(spark, history, sorts_of):
    view = spark.sql(staging_sql(f"({history.raw_sql(MARKETS)})", MARKETS))
    assert sorts_of(view) == SORTS_OF_KEY_AND_TEXT


def test_max_rows_per_scan_partition_does_not_grow_when_history_triples(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Synthetic data: random hex replaces the JSON documents so that few rows make large files.
    docs = pa.table(
        {"raw_json": [random.Random(n).randbytes(5000).hex() for n in range(100)]}
    )
    max_rows = []
    for num_row_groups in 20, 60:
        (folder := tmp_path / str(num_row_groups)).mkdir()
        table = pa.concat_tables([docs] * num_row_groups)
        path = folder / "raw_markets.parquet"
        pq.write_table(table, path, row_group_size=len(docs), compression="none")
        tasks = read_raw(session, str(folder), MARKETS).selectExpr(
            "spark_partition_id() AS task"
        )
        max_rows.append(
            max(row["count"] for row in tasks.groupBy("task").count().collect())
        )
    assert max_rows[1] <= max_rows[0]


def test_initial_refresh_sorts_no_parsed_fields_and_writes_in_key_order(
    history, written_sorts
):
    refresh_models(history)
    assert written_sorts == [SORTS_OF_KEY_AND_TEXT]
    files = Path(history.root, "latest_markets").rglob("*.parquet")
    keys_per_file = [
        pq.read_table(file)[MARKETS.key].drop_null().to_pylist() for file in files
    ]
    assert any(keys_per_file) and keys_per_file == [*map(sorted, keys_per_file)]


def test_apply_new_versions_sorts_no_parsed_fields(history, written_sorts):
    apply_new_versions(history, *map(history.raw, FEEDS))
    assert written_sorts == [SORTS_OF_KEY_AND_TEXT]


def test_staging_all_columns_sorts_no_parsed_fields(spark, messy_dir, sorts_of):
    assert sorts_of(stg_markets(spark, messy_dir)) == SORTS_OF_KEY_AND_TEXT


def test_streaming_micro_batch_sorts_no_parsed_fields(spark, messy_dir, written_sorts):
    stream_calibration_buckets(spark, messy_dir)
    assert written_sorts == [SORTS_OF_KEY_AND_TEXT]


def test_merging_into_stored_versions_sorts_no_parsed_fields(history, written_sorts):
    for _ in range(2):
        merge_latest(history, MARKETS, history.raw(MARKETS))
    assert written_sorts == [SORTS_OF_KEY_AND_TEXT] * 2


def test_recompute_after_batch_rollback_sorts_no_parsed_fields(history, written_sorts):
    withdraw(
        history, {MARKETS: history.raw(MARKETS).selectExpr("min(batch_id) AS batch_id")}
    )
    assert written_sorts == [SORTS_OF_KEY_AND_TEXT]


def test_forecast_inputs_are_parsed_after_sort(spark, messy_dir, sorts_of):
    details = read_details(spark, messy_dir, *FORECAST_INPUTS)
    assert sorts_of(details) == SORTS_OF_KEY_AND_TEXT
