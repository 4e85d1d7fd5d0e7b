"""Tests for full, checked and incremental builds, and the daily run."""

import json
import random
from datetime import datetime

import pytest

from tests.messy_data import generate_messy_tables
from tests.support import (
    Crash,
    assert_same_rows,
    crash_at_commit,
    day,
    event,
    make_input_df,
    market,
    make_raw_df,
    collect_dicts,
    run_reference_sql,
    make_staged_dfs,
    values,
    write_tables,
)
from truecurve.ingest.files import load_files
from truecurve.models import marts, summaries
from truecurve.models.incremental import (
    apply_new_versions,
    merge_latest,
    refresh_models,
)
from truecurve.models.staging import current_staging, latest_table, read_staged
from truecurve.operators import joins
from truecurve.plans.build import QUARANTINED_ROWS, rebuild_checked, rebuild_models
from truecurve.plans.daily import run_day
from truecurve.quality.column_tests import count_failures, flag_events, run_column_tests
from truecurve.schemas import EVENTS, MARKETS
from truecurve.sources.inputs import read_input
from truecurve.sources.warehouse import Warehouse


def make_warehouse(spark, tmp_path, markets, events=()):
    data_dir = write_tables(tmp_path / "data", raw_markets=markets, raw_events=events)
    return Warehouse(spark.newSession(), str(tmp_path / "warehouse"), data_dir)


def assert_marts_match(warehouse, data_dir):
    for name in marts.MARTS:
        assert_same_rows(
            collect_dicts(marts.read_mart(warehouse, name)),
            run_reference_sql(name, data_dir),
        )


def test_failed_rebuild_leaves_previous_models_readable(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, [market("A"), market("B", liquidity="n/a")]
    )
    rebuild_models(warehouse)
    with pytest.raises(Exception, match="unconvertible value"):
        rebuild_models(warehouse, strict=True)
    models = ("stg_markets", "stg_events", *marts.MARTS)
    counts = [warehouse.spark.table(name).count() for name in models]
    assert counts == [2, 0, 2, 1, 1]
    assert marts.read_mart(warehouse, marts.DETAILS).count() == 2


def test_column_tests_fail_on_errors_but_not_warnings(spark):
    events = make_raw_df(spark, [event("EV", "Unlisted")])
    warning_rows = [
        market("A", result=""),
        market("B", result=None, event_ticker="missing"),
    ]
    results = run_column_tests(events, make_raw_df(spark, warning_rows))
    assert results.passed
    assert values(results.report, "verdict") == ["pass"] * 11 + ["warn"] * 3
    results = run_column_tests(
        events, make_raw_df(spark, [*warning_rows, market("C", status="active")])
    )
    assert not results.passed
    assert values(results.report.filter("verdict = 'error'"), "column_name") == [
        "status"
    ]


def test_uniqueness_check_detects_duplicate_keys(spark):
    _, events = make_staged_dfs(spark, [], [event("A"), event(None)])
    report = count_failures({EVENTS: flag_events(events.union(events))})
    assert values(report.filter("test_name = 'unique'"), "failing_rows") == [2]


def test_checked_build_quarantines_errors_but_not_warnings(spark, tmp_path):
    markets = [
        market("sound", event_ticker="NBA"),
        market("orphan", event_ticker="missing"),
        market("spoiled"),
        market("spoiled", close_time=None, status="active", at=day(1)),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, markets, [event("NBA", title=None), event("EV")]
    )
    rebuild_checked(warehouse)
    valid_rows = values(
        marts.read_mart(warehouse, marts.DETAILS), "market_ticker", "category"
    )
    assert valid_rows == [("orphan", "Other"), ("sound", "Sports")]
    quarantine_df = warehouse.table(QUARANTINED_ROWS).read()
    failures = values(quarantine_df, "ticker", "column_name")
    assert failures == [
        ("NBA", "title"),
        ("spoiled", "close_time"),
        ("spoiled", "status"),
    ]
    assert (
        json.loads(values(quarantine_df, "ticker", "staged_row")[1][1])["status"]
        == "active"
    )


def test_merge_upserts_only_newer_versions(spark, warehouse):
    existing = [
        market(ticker, 1, at=day(1), title="old")
        for ticker in ("newer", "stale", "same", None)
    ]
    merge_latest(warehouse, MARKETS, make_raw_df(spark, existing))
    incoming = [
        market("newer", 2, at=day(2)),
        market("stale", 2),
        existing[2],
        market("new", 2),
    ]
    incoming = make_raw_df(spark, [*incoming, market(None, 2, at=day(1))])
    actions = dict(
        values(
            merge_latest(warehouse, MARKETS, incoming), "market_ticker", "merge_action"
        )
    )
    assert actions == {
        "newer": "updated",
        "stale": "kept",
        "same": "kept",
        "new": "inserted",
        None: "updated",
    }
    assert set(values(merge_latest(warehouse, MARKETS, incoming), "merge_action")) == {
        "kept"
    }
    table = latest_table(warehouse, MARKETS)
    assert (
        values(table.read(), "last_price", "title")
        == [(1, "old")] * 2 + [(2, None)] * 3
    )
    assert len(table.commits()) == 2


def test_refresh_publishes_inserts_updates_and_deletes(spark, warehouse):
    def refresh(events, markets):
        changes = apply_new_versions(
            warehouse, make_raw_df(spark, events), make_raw_df(spark, markets)
        )
        return values(
            changes, "market_ticker", "change_type", "old_category", "new_category"
        )

    refresh(
        [], [market("moved", event_ticker="LATE"), market("reopened"), market("resent")]
    )
    next_batch = [
        market("reopened", status="open", at=day(1)),
        market("resent", at=day(1)),
        market(None),
    ]
    assert refresh([event("LATE")], next_batch) == [
        (None, "insert", None, "Other"),
        ("moved", "update", "Other", "Politics"),
        ("reopened", "delete", "Other", None),
    ]
    assert refresh([event("LATE")], next_batch) == []
    published = marts.details_table(warehouse).notes("changes", "market_ticker string")
    assert values(published, "market_ticker") == [None, "moved", "reopened"]


def load_market(warehouse, ticker):
    line = (f"{ticker}.json.gz", 1, "markets", day(5), market(ticker)[2])
    load_files(warehouse, make_input_df(warehouse.spark, "landing_lines", [line]))


def test_refresh_with_new_data_after_checked_build_matches_unchecked_build(
    spark, tmp_path
):
    warehouse = make_warehouse(
        spark, tmp_path, [market("A"), market("B", close_time=None)]
    )
    refresh_models(warehouse)
    rebuild_checked(warehouse)
    load_market(warehouse, "C")
    changes = values(refresh_models(warehouse), "market_ticker", "change_type")
    assert changes == [("B", "insert"), ("C", "insert")]
    assert values(marts.read_mart(warehouse, marts.CALIBRATION), "total_markets") == [3]


def test_refresh_without_new_data_after_checked_build_matches_unchecked_build(
    spark, tmp_path
):
    warehouse = make_warehouse(
        spark, tmp_path, [market("A"), market("B", close_time=None)]
    )
    refresh_models(warehouse)
    rebuild_checked(warehouse)
    assert values(refresh_models(warehouse), "market_ticker", "change_type") == [
        ("B", "insert")
    ]
    assert values(marts.read_mart(warehouse, marts.CALIBRATION), "total_markets") == [2]


def test_summaries_update_incrementally_from_changes(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path), schema=None)
    aggregation_inputs = []

    def refresh_scans_details(*markets):
        aggregation_inputs.clear()
        apply_new_versions(
            warehouse, make_raw_df(spark, []), make_raw_df(spark, markets)
        )
        details_df = marts.read_mart(warehouse, marts.DETAILS)
        calibration_df = marts.read_mart(warehouse, marts.CALIBRATION)
        assert collect_dicts(calibration_df) == collect_dicts(
            marts.category_calibration(details_df)
        )
        return any(
            marts.DETAILS in file
            for df in aggregation_inputs
            for file in df.inputFiles()
        )

    price_totals = summaries._price_totals
    monkeypatch.setattr(
        summaries,
        "_price_totals",
        lambda df: aggregation_inputs.append(df) or price_totals(df),
    )
    first_batch = [
        market(f"M{n}", 10 * n, close_time=f"2025-0{n}-01") for n in range(1, 5)
    ]
    assert refresh_scans_details(
        *first_batch, market("outlier", 999_999, volume=5, close_time="2025-02-02")
    )
    assert not refresh_scans_details(*first_batch)
    assert len(warehouse.table(marts.BUCKETS).commits()) == 1
    assert not refresh_scans_details(
        market("outlier", status="open", at=day(1)), market("new", 7, "no")
    )
    assert refresh_scans_details(
        market("M4", status="open", at=day(1))
    ), "the latest market has gone"


def test_jobs_skip_parsing_on_refreshed_warehouse(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_markets=[market("A")])
    root = str(tmp_path / "w")
    refresh_models(Warehouse.open(spark, root, data_dir))
    [file] = read_staged(spark, root, MARKETS, ["status"]).inputFiles()
    assert "/latest_markets/" in file


def test_staging_reads_stored_versions_only_when_up_to_date(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, [market("A", 10), market("A", 20, at=day(1))]
    )
    parsed_rows = collect_dicts(current_staging(warehouse, MARKETS))
    refresh_models(warehouse)
    stored_df = current_staging(warehouse, MARKETS)
    assert all("/latest_markets/" in file for file in stored_df.inputFiles())
    assert_same_rows(collect_dicts(stored_df), parsed_rows)
    load_market(warehouse, "B")
    assert values(current_staging(warehouse, MARKETS), "market_ticker") == ["A", "B"]


def test_out_of_order_refreshes_with_crashes_match_full_build(
    spark, warehouse, messy_dir, monkeypatch
):
    tables = generate_messy_tables(seed=1)
    rng = random.Random(0)
    for rows in tables.values():
        rng.shuffle(rows)
    for batch_no in range(4):
        batch_dfs = [
            make_raw_df(spark, tables[feed.raw_table][batch_no::4])
            for feed in (EVENTS, MARKETS)
        ]
        monkeypatch.setattr(joins, "FEW_KEYS", 10_000 if batch_no % 2 else 0)
        crash_at_commit(monkeypatch, batch_no + 1)
        with pytest.raises(Crash):
            apply_new_versions(warehouse, *batch_dfs)
        apply_new_versions(warehouse, *batch_dfs)
    assert_marts_match(warehouse, messy_dir)


@pytest.mark.parametrize("incremental", [False, True])
def test_daily_run_resumes_after_crash(
    spark, messy_dir, tmp_path, monkeypatch, incremental
):
    warehouse = Warehouse(spark.newSession(), str(tmp_path), messy_dir)
    inputs = [
        read_input(warehouse.spark, messy_dir, name)
        for name in ("api_pages", "landing_lines")
    ]
    if incremental:
        refresh_models(warehouse)
    for commit_no in (3, 3):
        crash_at_commit(monkeypatch, commit_no)
        with pytest.raises(Crash):
            run_day(warehouse, *inputs, datetime(2026, 1, 1, 6), incremental)
    for _ in range(2):
        run_day(warehouse, *inputs, datetime(2026, 1, 1, 6), incremental)
        calibration_curve = collect_dicts(warehouse.spark.table(marts.BUCKETS))
        assert_same_rows(calibration_curve, run_reference_sql("daily_run", messy_dir))
    assert len(warehouse.loads.commits()) == 2
