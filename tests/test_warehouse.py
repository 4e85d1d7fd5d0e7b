"""Tests for opening a warehouse and running jobs against it."""

import pytest

from tests.support import assert_same_rows, collect_dicts, run_reference_sql, values
from truecurve.catalog import JOBS
from truecurve.ingest.files import load_files
from truecurve.plans.ingest import ingest_pages
from truecurve.schemas import SNAPSHOT_CLOCK
from truecurve.sources.inputs import read_input
from truecurve.sources.warehouse import Warehouse


def test_open_validates_and_persists_history_path(
    spark, tmp_path, messy_dir, empty_dir
):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, root, f"{messy_dir}-mistyped")
    with pytest.raises(ValueError, match="other than"):
        Warehouse.open(spark, root, root)
    assert Warehouse.find(spark, root) is None
    created = Warehouse.open(spark, root, messy_dir)
    assert (
        Warehouse.open(spark, root)
        == Warehouse.open(spark, root, f"{messy_dir}/")
        == created
    )
    with pytest.raises(ValueError, match="was created on"):
        Warehouse.open(spark, root, empty_dir)


def test_jobs_read_ingested_data_without_modifying_warehouse(
    spark, tmp_path, messy_dir
):
    root = str(tmp_path)
    warehouse = Warehouse.open(spark, root, messy_dir)
    load_files(warehouse, read_input(spark, messy_dir, "landing_lines"))
    ingest_pages(warehouse, read_input(spark, messy_dir, "api_pages"), SNAPSHOT_CLOCK)
    files_before = sorted(tmp_path.rglob("*"))

    curve = collect_dicts(JOBS["mart_calibration_buckets"](spark, root))
    assert_same_rows(curve, run_reference_sql("daily_run", messy_dir))
    assert "loadable" not in values(JOBS["landing_file_check"](spark, root), "verdict")
    watermarks = values(
        read_input(spark, root, "ingestion_metadata"), "feed", "last_processed_ts"
    )
    assert ("markets", SNAPSHOT_CLOCK) in watermarks
    with pytest.raises(ValueError, match="is a warehouse"):
        JOBS["stream_late_events"](spark, root)
    assert sorted(tmp_path.rglob("*")) == files_before
