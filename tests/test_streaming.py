"""Test that streams match batch results regardless of order, batching, replays or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.messy_data import generate_messy_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    crash_at_commit,
    day,
    make_df,
    make_input_df,
    collect_dicts,
    run_reference_sql,
    values,
)
from truecurve.ingest.files import load_files
from truecurve.models import marts
from truecurve.schemas import INPUT_SCHEMAS
from truecurve.sources.folders import CommitLog
from truecurve.sources.inputs import read_input, stream_input
from truecurve.sources.warehouse import Warehouse
from truecurve.streaming import monitors
from truecurve.streaming.live_marts import start_live_marts
from truecurve.streaming.raw_load import (
    append_new_lines,
    read_routed_lines,
    start_raw_load,
)

PARTS = 4


def write_stream_parts(data_dir, table, parts):
    """Shuffle a messy table's rows and append the given quarters as new Parquet files."""
    rows = generate_messy_tables(seed=1)[table]
    random.Random(0).shuffle(rows)
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    for part in parts:
        file_name = f"{len(list(path.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[table], rows[part::PARTS]), path / file_name
        )


def run_stream_with_restarts(spark, data_dir, tables, start_query, monkeypatch):
    """Stream half the input, stop, then stream the rest with crashes before and after a write."""

    def run_query():
        streams = (
            stream_input(spark, str(data_dir), t, files_per_batch=1) for t in tables
        )
        start_query(*streams).awaitTermination()

    for table in tables:
        write_stream_parts(data_dir, table, [0, 1])
    run_query()
    for table in tables:
        write_stream_parts(data_dir, table, [2, 3])
    crash_at_commit(monkeypatch, 1)
    with pytest.raises(StreamingQueryException, match="Crash"):
        run_query()
    run_query()
    # Delete the last checkpoint commit so Spark replays a batch whose output is already written.
    [commits_dir] = Path(data_dir).glob("warehouse/checkpoints/*/commits")
    for commit_file in commits_dir.glob("*3*"):
        commit_file.unlink()
    run_query()


@pytest.mark.parametrize(
    ("monitor", "statement"),
    [
        (monitors.LATEST_MARKETS, "stream_latest_markets"),
        (monitors.DAILY_LOAD_QUALITY, "stream_daily_load_quality"),
        (monitors.FIRST_SETTLEMENTS, "stream_first_settlements"),
        (monitors.EVENT_ARRIVALS, "stream_late_events"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_monitors_resume(
    spark, warehouse, tmp_path, messy_dir, monkeypatch, monitor, statement
):
    tables = [feed.raw_table for feed in monitor.feeds]
    run_stream_with_restarts(
        spark,
        tmp_path,
        tables,
        lambda *streams: monitor.start(warehouse, *streams),
        monkeypatch,
    )
    table = monitor.table(warehouse)
    assert len(table.commits()) == PARTS
    assert_same_rows(
        collect_dicts(table.read()), run_reference_sql(statement, messy_dir)
    )


def test_live_marts_resume(spark, warehouse, tmp_path, messy_dir, monkeypatch):
    tables = ["raw_events", "raw_markets"]
    run_stream_with_restarts(
        spark,
        tmp_path,
        tables,
        lambda *streams: start_live_marts(warehouse, *streams),
        monkeypatch,
    )
    for name in (marts.BUCKETS, marts.CALIBRATION):
        assert_same_rows(
            collect_dicts(marts.read_mart(warehouse, name)),
            run_reference_sql(name, messy_dir),
        )


def test_landing_lines_are_loaded_exactly_once(spark, tmp_path, messy_dir, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), messy_dir)
    run_stream_with_restarts(
        spark,
        tmp_path,
        ["landing_lines"],
        lambda stream: start_raw_load(warehouse, stream),
        monkeypatch,
    )
    write_stream_parts(tmp_path, "landing_lines", [0])
    replay_stream = stream_input(spark, str(tmp_path), "landing_lines")
    start_raw_load(warehouse, replay_stream).awaitTermination()
    loaded_counts = load_files(warehouse, read_input(spark, messy_dir, "landing_lines"))
    assert loaded_counts == {"events": 0, "markets": 0}
    assert_same_rows(
        collect_dicts(read_routed_lines(warehouse)),
        run_reference_sql("stream_raw_load", messy_dir),
    )


def test_deduplication_scans_only_batches_with_matching_files(spark, warehouse):
    def append_lines(*line_keys):
        lines = [
            (file_name, line_no, "markets", day(0), "{}")
            for file_name, line_no in line_keys
        ]
        append_new_lines(warehouse, make_input_df(spark, "landing_lines", lines))

    append_lines(("a", 1), ("a", 1))
    append_lines(("b", 1))
    append_lines(("a", 1), ("a", 2))
    append_lines(("b", 1))
    assert values(read_routed_lines(warehouse), "file_name", "line_no") == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
    ]
    assert len(warehouse.loads.commits()) == 3
    scanned_df = warehouse.streamed_lines(make_df(spark, "file_name string", [("b",)]))
    assert values(scanned_df, "file_name") == ["b"]


def test_micro_batch_lists_committed_loads_once(spark, warehouse, monkeypatch):
    lines_df = make_input_df(
        spark, "landing_lines", [("a", n, "events", day(0), "{}") for n in (1, 2)]
    )
    append_new_lines(warehouse, lines_df.filter("line_no = 1"))
    listed_logs = []
    original_commits = CommitLog.commits
    monkeypatch.setattr(
        CommitLog,
        "commits",
        lambda self: listed_logs.append(self) or original_commits(self),
    )
    append_new_lines(warehouse, lines_df)
    assert listed_logs == [warehouse.loads]


def test_output_table_is_readable_while_stream_runs(spark, warehouse, tmp_path):
    monitor = monitors.DAILY_LOAD_QUALITY
    write_stream_parts(tmp_path, "raw_markets", [])
    query = monitor.start(
        warehouse, stream_input(spark, str(tmp_path), "raw_markets"), every="1 second"
    )
    try:
        for part in range(2):
            write_stream_parts(tmp_path, "raw_markets", [part])
            query.processAllAvailable()
            document_count = sum(
                row["documents"]
                for row in collect_dicts(monitor.table(warehouse).read())
            )
            assert (
                document_count
                == read_input(spark, str(tmp_path), "raw_markets").count()
            )
    finally:
        query.stop()
