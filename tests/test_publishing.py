"""Test the relations and comments published to the catalog, and repairs to the raw history."""

import json
from pathlib import Path

import pytest

from tests.support import (
    Crash,
    assert_same_rows,
    collect_by_key,
    crash_at_commit,
    day,
    event,
    event_document,
    make_df,
    make_input_df,
    market,
    market_document,
    collect_dicts,
    values,
    write_tables,
)
from truecurve.ingest.files import load_files
from truecurve.ingest.state import read_state
from truecurve.models import marts
from truecurve.models.descriptions import RELATIONS
from truecurve.models.incremental import refresh_models
from truecurve.models.staging import stage_feed
from truecurve.plans.build import rebuild_models
from truecurve.plans.published import data_dictionary
from truecurve.plans.repairs import backfill, withdraw
from truecurve.schemas import FEEDS, MARKETS
from truecurve.sources.inputs import read_input
from truecurve.sources.warehouse import Warehouse


def load(warehouse, file_name, timestamp, *documents):
    lines = [
        (file_name, n, "markets", timestamp, json.dumps(document))
        for n, document in enumerate(documents)
    ]
    load_files(warehouse, make_input_df(warehouse.spark, "landing_lines", lines))


def read_published_marts(spark):
    """Return per-market prices and each summary mart's market count, read from a new session."""
    details_df, by_category_df, by_bucket_df = (
        spark.newSession().table(f"marts.{m}") for m in marts.MARTS
    )
    counts = sum(values(by_category_df, "total_markets")), sum(
        values(by_bucket_df, "num_markets")
    )
    return dict(values(details_df, "market_ticker", "predicted_prob")), *counts


def test_published_marts_reflect_only_successful_builds_and_refreshes(
    spark, warehouse, monkeypatch
):
    load(warehouse, "first", day(1), market_document("A"), market_document("B"))
    rebuild_models(warehouse)
    assert read_published_marts(spark) == ({"A": 0.5, "B": 0.5}, 2, 2)
    refresh_models(warehouse)
    load(
        warehouse,
        "second",
        day(2),
        market_document("A", 70),
        market_document("B", status="open"),
    )
    crash_at_commit(monkeypatch, 6)
    with pytest.raises(Crash):
        refresh_models(warehouse)
    assert read_published_marts(spark) == ({"A": 0.5, "B": 0.5}, 2, 2)
    refresh_models(warehouse)
    assert read_published_marts(spark) == ({"A": 0.7}, 1, 1)
    for name in RELATIONS:
        assert spark.catalog.getTable(f"marts.{name}").description
        assert all(
            field.metadata["comment"] for field in spark.table(f"marts.{name}").schema
        )


def test_published_raw_and_staging_relations_match_library_output(
    spark, tmp_path, messy_dir
):
    warehouse = Warehouse(spark, str(tmp_path), messy_dir, schema="other")
    load_files(warehouse, read_input(spark, messy_dir, "landing_lines"))
    withdraw(warehouse, {MARKETS: warehouse.raw(MARKETS).orderBy("batch_id").limit(1)})
    reader_session = spark.newSession()
    for feed in FEEDS:
        raw_df = warehouse.raw(feed)
        for name, expected_df in (feed.raw_table, raw_df), (
            feed.staging_view,
            stage_feed(raw_df, feed),
        ):
            actual = collect_dicts(reader_session.table(f"other.{name}"))
            assert_same_rows(actual, collect_dicts(expected_df.drop("fetch_order")))


def test_data_dictionary_lists_every_column(spark, tmp_path):
    markets = [market("A", title=""), market("A", title=""), market("B", status="open")]
    dictionary_df = data_dictionary(spark, write_tables(tmp_path, raw_markets=markets))
    entries = collect_by_key(dictionary_df, "relation_name", "column_name")
    fields = ("layer", "column_no", "data_type", "tests", "row_count", "null_rows")
    expected = {
        ("raw_markets", "raw_json"): ("raw", 3, "string", "", 3, 0),
        ("stg_markets", "title"): ("staging", 4, "string", "", 2, 1),
        ("stg_markets", "status"): (
            "staging",
            8,
            "string",
            "accepted_values,not_null",
            2,
            0,
        ),
        ("stg_markets", "last_price"): ("staging", 16, "decimal(10,4)", "", 2, 0),
        ("stg_events", "ingested_at"): ("staging", 10, "timestamp_ntz", "", 0, 0),
        ("mart_calibration", "total_volume"): ("marts", 9, "decimal(30,0)", "", 1, 1),
    }
    assert {
        key: tuple(entries[key][field] for field in fields) for key in expected
    } == expected
    assert len(entries) == 74
    assert all(
        e["relation_description"] and e["column_description"] for e in entries.values()
    )


def test_withdrawal_restores_earlier_versions(spark, warehouse, monkeypatch):
    load(
        warehouse,
        "good",
        day(1),
        market_document("reverted", 10),
        market_document("kept", 10),
    )
    bad_documents = [
        market_document(ticker, 20) for ticker in ("reverted", "kept", "removed")
    ]
    load(warehouse, "bad", day(2), *bad_documents)
    load(warehouse, "later", day(3), market_document("kept", 30))
    refresh_models(warehouse)
    batches = {
        MARKETS: make_df(spark, "batch_id string", [(f"{day(2).isoformat()}.000000",)])
    }
    crash_at_commit(monkeypatch, 4)
    with pytest.raises(Crash):
        withdraw(warehouse, batches)
    assert read_published_marts(spark) == (
        {"reverted": 0.2, "kept": 0.3, "removed": 0.2},
        3,
        3,
    )
    withdraw(warehouse, batches)
    files_before = sorted(Path(warehouse.root).rglob("*"))
    assert withdraw(warehouse, batches).isEmpty()
    assert sorted(Path(warehouse.root).rglob("*")) == files_before
    assert read_published_marts(spark) == ({"reverted": 0.1, "kept": 0.3}, 2, 2)
    assert (
        values(warehouse.withdrawn_rows(), "feed", "ingested_at")
        == [("markets", day(2))] * 3
    )
    assert warehouse.raw(MARKETS).count() == 3


def test_retried_backfill_loads_once_and_preserves_watermarks(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        raw_markets=[
            market("overdue", status="closed"),
            market("orphan", event_ticker="LOST"),
        ],
        raw_events=[event("EV")],
        ingestion_metadata=[("markets", day(5), None, None, None)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), data_dir)
    bodies = {
        "markets": [
            market_document(*m) for m in [("overdue", 1), ("overdue", 80), ("new", 1)]
        ],
        "events": [event_document("LOST", "Climate")],
    }
    pages = [
        (n, n, feed, day(9), None, 200, json.dumps(bodies))
        for n, feed in enumerate(bodies)
    ]
    pages = make_input_df(spark, "api_pages", pages)
    crash_at_commit(monkeypatch, 2)
    with pytest.raises(Crash):
        backfill(warehouse, pages, day(10))
    backfill(warehouse, pages, day(10))
    details = values(
        marts.read_mart(warehouse, marts.DETAILS), "category", "predicted_prob"
    )
    assert details == [("Climate", 0.5), ("Politics", 0.8)]
    assert [warehouse.raw(feed).count() for feed in FEEDS] == [2, 3]
    assert values(read_state(warehouse), "last_processed_ts") == [day(5)]
