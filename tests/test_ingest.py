"""Test exactly-once ingestion of files and API pages, using synthetic valid and corrupt data."""

import gzip
import json
import os
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.support import (
    Crash,
    assert_same_rows,
    collect_by_key,
    crash_at_commit,
    day,
    make_input_df,
    market_document,
    collect_dicts,
    run_reference_sql,
    values,
)
from truecurve.ingest.files import (
    MALFORMED_LINES,
    check_files,
    load_files,
    load_landing_area,
)
from truecurve.ingest.pages import (
    extract_closed_documents,
    land_documents,
    walk_cursors,
    warn_of_incomplete_fetches,
)
from truecurve.ingest.state import apply_queued_updates, read_state
from truecurve.models.staging import stage_feed
from truecurve.plans.ingest import ingest_pages, ingest_report
from truecurve.quality.raw_audits import batch_audit
from truecurve.schemas import EVENTS, MARKETS
from truecurve.sources import landing
from truecurve.sources.inputs import read_input
from truecurve.sources.landing import read_landing_area
from truecurve.sources.warehouse import Warehouse

CLOCK = day(10)


def write_landing_file(landing_dir, feed, name, lines, modified_at=day(0)):
    path = Path(landing_dir, feed, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(lines).encode()))
    os.utime(path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)


def load_landed_files(warehouse, landing_dir):
    return load_files(
        warehouse,
        read_landing_area(warehouse.spark, str(landing_dir), warehouse.load_history()),
    )


def closed_market(ticker, **overrides):
    return market_document(ticker, **{"status": "closed", **overrides})


def page(page_id, documents, feed="markets", fetch=1, status=200):
    return (
        page_id,
        fetch,
        feed,
        day(9),
        f"c{page_id}",
        status,
        json.dumps({feed: documents}),
    )


def list_paths_recursively(directory):
    return sorted(Path(directory).rglob("*"))


def test_gzip_files_are_loaded_atomically_and_exactly_once(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    write_landing_file(
        landing_dir,
        "markets",
        "m 1+%é.json.gz",
        ['{"ticker": "é"} \r\n', "\n", "[]\n", "[]"],
        dst_gap_time,
    )
    write_landing_file(
        landing_dir, "markets", "m2.json.gz", ['{"ticker": "B"}\n', '{"ticker": "C\n']
    )
    write_landing_file(landing_dir, "events", "e1.json.gz", ['{"event_ticker": "E"}\n'])
    assert load_landed_files(warehouse, landing_dir) == {"events": 1, "markets": 3}
    metadata = (dst_gap_time, "2025-03-09T02:30:00.000000")
    loaded_rows = values(
        warehouse.loaded("raw_markets"),
        "line_no",
        "raw_json",
        "ingested_at",
        "batch_id",
    )
    assert loaded_rows == [
        (1, '{"ticker": "é"} ', *metadata),
        (3, "[]", *metadata),
        (4, "[]", *metadata),
    ]

    paths_before = list_paths_recursively(warehouse.root)
    assert load_landed_files(warehouse, landing_dir) == {"events": 0, "markets": 0}
    assert list_paths_recursively(warehouse.root) == paths_before

    write_landing_file(
        landing_dir, "markets", "m2.json.gz", ['{"ticker": "B"}\n', '{"ticker": "C"}\n']
    )
    assert load_landed_files(warehouse, landing_dir) == {"events": 0, "markets": 2}
    assert values(warehouse.load_history(), "file_name") == [
        "e1.json.gz",
        "m 1+%é.json.gz",
        "m2.json.gz",
    ]


def test_check_files_quarantines_malformed_lines(spark, warehouse, tmp_path):
    write_landing_file(tmp_path, "markets", "good.gz", ["{}\n"] * 3)
    write_landing_file(
        tmp_path, "markets", "bad.gz", ["{}\n", " \n", "{'a': 1}\n", "{}{}\n"]
    )
    write_landing_file(tmp_path, "events", "blank.gz", ["\t\n"])
    write_landing_file(tmp_path, "trades", "foreign.gz", ["{}\n"])
    validation_df = check_files(warehouse, read_landing_area(spark, str(tmp_path)))
    assert values(validation_df, "file_name", "verdict", "first_bad_line") == [
        ("bad.gz", "rejected", 3),
        ("blank.gz", "empty", None),
        ("foreign.gz", "rejected", None),
        ("good.gz", "loadable", None),
    ]
    quarantined = values(
        warehouse.table(MALFORMED_LINES).read(), "file_name", "line_no", "line_text"
    )
    assert quarantined == [("bad.gz", 3, "{'a': 1}"), ("bad.gz", 4, "{}{}")]


@pytest.mark.parametrize("in_memory_bytes", [landing.IN_MEMORY_BYTES, 0])
def test_all_files_are_validated_and_rejected_files_do_not_block_others(
    warehouse, tmp_path, monkeypatch, in_memory_bytes
):
    monkeypatch.setattr(landing, "IN_MEMORY_BYTES", in_memory_bytes)
    gzipped = gzip.compress(
        "".join(f'{{"ticker": "{n}"}}\n' for n in range(5000)).encode()
    )
    files = {
        "markets/two members.gz": (gzipped + gzipped, "loadable"),
        "markets/plain[1].json": (b"{}\n[]", "loadable"),
        "markets/cut.gz": (gzipped[: len(gzipped) // 2], "rejected"),
        "markets/checksum.gz": (gzipped[:-8] + bytes(4) + gzipped[-4:], "rejected"),
        "markets/not packed.gz": (b"{}\n" * 20, "rejected"),
        "markets/upload.tmp": (b"{}\n", "rejected"),
        "events/nothing.jsonl": (b"", "empty"),
        "stray.json": (b"{}\n", "rejected"),
    }
    landing_dir = tmp_path / "landing"
    for name, (content, _) in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    for valid_file_status in ("loadable", "already_loaded"):
        statuses = dict(
            values(
                load_landing_area(warehouse, str(landing_dir)), "file_name", "verdict"
            )
        )
        assert statuses == {
            Path(name).name: status.replace("loadable", valid_file_status)
            for name, (_, status) in files.items()
        }
        assert warehouse.raw(MARKETS).count() == 10_002


def test_uncompressed_file_line_numbers_are_contiguous_across_splits(
    sliced_spark, tmp_path
):
    sliced_spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "markets").mkdir()
    (tmp_path / "markets" / "m.json").write_text("\n".join(map(str, range(1, 1001))))
    lines = values(
        read_landing_area(sliced_spark, str(tmp_path)), "line_no", "line_text"
    )
    assert lines == [(line_no, str(line_no)) for line_no in range(1, 1001)]


def test_ingesting_both_feeds_passes_batch_audit(spark, tmp_path):
    warehouse = Warehouse.open(spark, str(tmp_path))
    pages = [
        page(1, [closed_market("A")]),
        page(2, [{"status": "closed"}], "events", fetch=2),
    ]
    ingest_pages(warehouse, make_input_df(spark, "api_pages", pages), CLOCK)
    audit = values(batch_audit(spark, str(tmp_path)), "feed", "files", "finding")
    assert audit == [("events", 1, "ok"), ("markets", 1, "ok")]


def test_extraction_preserves_numeric_literals(spark):
    document = '{"a":[1e400,"2e400"],"status":"closed","ticker":1e2,"v":1.2345678901234567891e19}'
    pages = [(1, 1, "markets", day(9), None, 200, f'{{"markets": [{document}]}}')]
    empty_state_df = make_input_df(spark, "ingestion_metadata", [])
    documents_df = extract_closed_documents(
        make_input_df(spark, "api_pages", pages), empty_state_df
    )
    assert values(documents_df, "ticker", "document") == [("1e2", document)]


def test_warns_when_fetch_is_missing_first_page(spark, caplog):
    warn_of_incomplete_fetches(make_input_df(spark, "api_pages", [page(1, [])]))
    assert "1 fetches ended as broken" in caplog.text


def test_interrupted_load_commits_nothing_and_can_be_retried(
    warehouse, tmp_path, monkeypatch
):
    write_landing_file(tmp_path / "landing", "markets", "m.gz", ["{}\n"] * 5)
    crash_at_commit(monkeypatch, 1)
    with pytest.raises(Crash):
        load_landed_files(warehouse, tmp_path / "landing")
    assert warehouse.raw(MARKETS).count() == warehouse.load_history().count() == 0
    load_landed_files(warehouse, tmp_path / "landing")
    assert warehouse.raw(MARKETS).count() == 5


def test_landed_documents_preserve_full_payload(spark, warehouse):
    nested_document = closed_market(
        "A", legs=[{"of": None}, "line\nbreak 🏆"], strike={"floor": 2**70, "cap": 0.1}
    )
    pages = [
        page(1, [closed_market("open", status="open"), nested_document]),
        page(2, [closed_market("B")], fetch=2),
    ]
    pages += [
        page(3, [], fetch=2, status=502),
        page(4, [{"status": "closed"}], "events", fetch=3),
    ]
    empty_state_df = make_input_df(spark, "ingestion_metadata", [])
    documents_df = extract_closed_documents(
        make_input_df(spark, "api_pages", pages), empty_state_df
    )
    assert values(documents_df, "page_id", "doc_no", "ticker") == [
        (1, 2, "A"),
        (4, 1, None),
    ]
    landing_dir = Path(land_documents(warehouse, documents_df).path)
    [file] = landing_dir.glob("feed=markets/*.gz")
    assert [json.loads(line) for line in gzip.open(file, "rt", encoding="utf-8")] == [
        nested_document
    ]


def test_deduplication_keeps_last_fetched_document_within_run(sliced_spark, tmp_path):
    """Prices decrease with fetch order, so ordering by raw JSON would keep the earliest version."""
    pages = [
        page(n, [closed_market(f"M{i % 3}", price=99 - 6 * n - i) for i in range(6)])
        for n in range(14)
    ]
    random.Random(0).shuffle(pages)
    warehouse = Warehouse(sliced_spark, str(tmp_path))
    ingest_pages(warehouse, make_input_df(sliced_spark, "api_pages", pages), CLOCK)
    assert warehouse.load_history().count() > 1
    ordered_rows = collect_dicts(warehouse.raw(MARKETS).orderBy("fetch_order"))
    prices = [json.loads(row["raw_json"])["last_price"] for row in ordered_rows]
    assert prices == list(range(99, 15, -1))
    assert values(stage_feed(warehouse.raw(MARKETS), MARKETS), "last_price") == [
        16,
        17,
        18,
    ]


def test_first_ingest_is_full_load_and_later_runs_start_at_watermark(spark, warehouse):
    close_times = {"old": day(1), "at the mark": CLOCK, "new": day(11)}
    documents = [
        closed_market(ticker, close_time=time.isoformat())
        for ticker, time in close_times.items()
    ]
    pages_df = make_input_df(spark, "api_pages", [page(1, documents)])
    assert ingest_pages(warehouse, pages_df, CLOCK) == {"events": 0, "markets": 3}
    loaded_counts = ingest_pages(warehouse, pages_df, day(12))
    report = collect_by_key(ingest_report(warehouse, loaded_counts), "feed")
    assert list(report["markets"].values()) == [
        "markets",
        2,
        5,
        day(12),
        day(12),
        5,
        "SUCCESS",
    ]
    assert list(report["events"].values()) == ["events", 0, 0, None, None, None, None]
    assert ingest_pages(warehouse, pages_df, day(13)) == {"events": 0, "markets": 0}
    assert values(read_state(warehouse), "feed", "last_processed_ts") == [
        ("markets", day(12))
    ]
    assert not list(Path(warehouse.root).rglob("*events"))


@pytest.mark.parametrize("step", [1, 2, 3], ids=["landing", "loading", "marking"])
def test_ingest_recovers_from_crash_at_any_step(
    spark, messy_dir, tmp_path, monkeypatch, step
):
    warehouse = Warehouse(spark, str(tmp_path), messy_dir)
    run_time = datetime(2026, 1, 1, 6)
    pages_df = read_input(spark, messy_dir, "api_pages")
    initial_state = collect_dicts(read_state(warehouse))
    crash_at_commit(monkeypatch, step)
    with pytest.raises(Crash):
        ingest_pages(warehouse, pages_df, run_time)
    assert collect_dicts(read_state(warehouse)) == initial_state
    for _ in range(2):
        report_df = ingest_report(
            warehouse, ingest_pages(warehouse, pages_df, run_time)
        )
        assert_same_rows(
            collect_dicts(report_df), run_reference_sql("incremental_ingest", messy_dir)
        )
    assert {"retired", "idle", EVENTS.name} < set(values(read_state(warehouse), "feed"))


def test_queued_updates_are_applied_exactly_once(spark, warehouse, monkeypatch):
    updates = [(n, "markets", day(n), day(-n), 10, "SUCCESS") for n in range(3)]
    apply_queued_updates(
        warehouse, make_input_df(spark, "metadata_updates", updates[:2])
    )
    updates_df = make_input_df(spark, "metadata_updates", updates)
    crash_at_commit(monkeypatch, 1)
    with pytest.raises(Crash):
        apply_queued_updates(warehouse, updates_df)
    assert values(read_state(warehouse), "records_processed") == [20]
    for _ in range(2):
        apply_queued_updates(warehouse, updates_df)
        state_df = read_state(warehouse)
        assert values(state_df, "records_processed", "last_processed_ts") == [
            (30, day(-2))
        ]


def test_cursor_traversal_of_long_fetches_matches_reference_sql(spark, messy_dir):
    actual_df = walk_cursors(
        read_input(spark, messy_dir, "api_pages"), short_fetch_pages=3
    )
    expected = run_reference_sql("fetch_cursor_walk", messy_dir)
    assert {row["outcome"] for row in expected} == {
        "complete",
        "failed",
        "broken",
        "loop",
    }
    assert_same_rows(collect_dicts(actual_df), expected)
