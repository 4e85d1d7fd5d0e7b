"""Test table storage: atomic writes, upserts and the shared checkpoint directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.support import Crash, crash_at_commit, day, make_df, make_input_df, values
from truecurve.ingest.files import load_files
from truecurve.session import (
    run_concurrently,
    materialize,
    materialize_table,
    new_scratch_path,
    get_checkpoint_dir,
    temporary_results,
)
from truecurve.sources import tables

SCHEMA = "key string, value int"


def pairs(spark, *rows):
    return make_df(spark, SCHEMA, rows)


def test_replace_does_not_affect_existing_reader(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    assert values(table.read(), "key") == []
    table.replace(pairs(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(pairs(spark, ("b", 2)), "second")
    assert values(table.read(), "key") == ["b"]
    assert values(snapshot_df, "key") == ["a"]
    assert table.find("second") and not table.find("third")


def test_reading_table_without_schema_or_data_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_failed_write_preserves_previous_version(spark, warehouse, monkeypatch):
    table = warehouse.table("t", SCHEMA)
    table.replace(pairs(spark, ("a", 1)), seen=pairs(spark, ("note", 1)))
    with pytest.raises(Exception, match="no good"):
        table.replace(
            spark.range(9).select(raise_error("no good").cast("string").alias("key"))
        )
    crash_at_commit(monkeypatch, 1)
    with pytest.raises(Crash):
        table.replace(pairs(spark, ("b", 2)), "label", seen=pairs(spark, ("lost", 2)))
    assert values(table.read(), "key") == ["a"]
    assert values(table.notes("seen", SCHEMA), "key") == ["note"]
    assert not table.find("label")
    assert values(table.replace(pairs(spark, ("c", 3)), "label"), "key") == ["c"]


def test_upserts_match_reference_dict_across_compactions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    rng, expected = random.Random(0), {}
    table = warehouse.keyed_table("t", "key", SCHEMA)
    for version in range(10):
        changes = [
            (key, version, rng.random() < 0.3)
            for key in rng.sample([None, "", *"abcd"], 3)
        ]
        table.upsert(make_df(spark, f"{SCHEMA}, is_deleted boolean", changes))
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        active_rows = {
            key: value for key, value in expected.items() if value is not None
        }
        assert dict(values(table.read(), "key", "value")) == active_rows
        assert table.read().count() == len(active_rows)
    assert [commit.kind for commit in table.commits()].count("full") == 3


def test_small_upserts_are_compacted_without_rewriting_base(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table = warehouse.keyed_table("t", "key", SCHEMA)
    expected = {str(n): 0 for n in range(100)}
    table.replace(pairs(spark, *expected.items()))
    for version in range(1, 5):
        changes = [(None, version, False), (str(version), 0, True)]
        table.upsert(make_df(spark, f"{SCHEMA}, is_deleted boolean", changes))
        expected[None] = version
        del expected[str(version)]
    assert [c.kind for c in table.commits()] == [
        "full",
        "upsert",
        "upsert",
        "folded",
        "upsert",
    ]
    assert len(table.superseded()) == 2
    for df in (table.read(), spark.sql(table.sql())):
        actual = values(df, "key", "value")
        assert dict(actual) == expected and len(actual) == len(expected)


def test_concurrent_writer_is_detected(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    with pytest.raises(RuntimeError, match="another job"), table.commit("full"):
        table.replace(pairs(spark, ("second", 2)))
    assert [commit.number for commit in table.commits()] == [2]


def test_only_replaced_rows_and_abandoned_writes_are_superseded(
    spark, warehouse, monkeypatch
):
    table = warehouse.keyed_table("t", "key", SCHEMA)
    table.replace(pairs(spark, ("a", 1)), seen=pairs(spark, ("note", 1)))
    crash_at_commit(monkeypatch, 1)
    with pytest.raises(Crash):
        table.replace(pairs(spark, ("b", 2)))
    assert warehouse.superseded() == []
    table.replace(pairs(spark, ("c", 3)))
    table.upsert(pairs(spark, ("d", 4)))
    for file_name in ("first.gz", "second.gz"):
        line = (file_name, 1, "markets", day(0), "{}")
        load_files(warehouse, make_input_df(spark, "landing_lines", [line]))
    superseded_paths = [path.split("/warehouse/")[1] for path in warehouse.superseded()]
    assert superseded_paths == ["t/00000001-full/rows", "t/00000002-full"]


def test_label_with_path_traversal_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="label"):
        warehouse.table("t").replace(pairs(spark), "../elsewhere")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_temporary_results_deletes_only_files_created_in_scope(spark):
    def write_result_file():
        return Path(
            materialize_table(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )

    existing_file = write_result_file()
    with temporary_results(spark):
        temp_files = [write_result_file(), *run_concurrently(spark, write_result_file)]
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert existing_file.exists() and write_result_file().exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
