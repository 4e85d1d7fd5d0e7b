"""Test how often repairs scan the raw history and how they handle malformed or duplicate rows."""

import json
import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    day,
    event,
    event_document,
    make_df,
    make_input_df,
    market,
    market_document,
    raw_row,
    values,
    write_tables,
)
from truecurve.models import marts
from truecurve.plans.repairs import backfill, backfill_run, withdraw, withdraw_batches
from truecurve.schemas import FEEDS, MARKETS
from truecurve.sources.warehouse import Warehouse

WATERMARKS = [("markets", day(5), None, None, None)]
JANUARY = day(0).date()


def make_pages(**documents):
    body = json.dumps(documents)
    return [(n, n, feed, day(9), None, 200, body) for n, feed in enumerate(documents)]


@pytest.fixture
def raw_scans(spark, messy_dir, monkeypatch, capsys):
    """Return a function that runs a job and lists each raw table scan's read schema, per feed."""

    def patch_with_explain(target_class, method_name):
        original_action = getattr(target_class, method_name)

        def explain_and_run(self, *args, **kwargs):
            (self._df if target_class is DataFrameWriter else self).explain("formatted")
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, explain_and_run)

    patch_with_explain(DataFrameWriter, "parquet")
    for method_name in "checkpoint", "isEmpty", "collect":
        patch_with_explain(type(spark.range(0)), method_name)

    def capture_scans(job):
        job(spark, messy_dir).explain("formatted")
        plans = capsys.readouterr().out
        scan_pattern = (
            r"Location: .*/{}\.parquet.*\n(?:PushedFilters: .*\n)?ReadSchema: (.*)"
        )
        return [
            re.findall(scan_pattern.format(feed.raw_table), plans) for feed in FEEDS
        ]

    return capture_scans


def test_backfill_scans_history_once_to_repair_and_once_to_compare(raw_scans):
    assert [len(scans) for scans in raw_scans(backfill_run)] == [2, 2]


def test_backfilled_document_applies_only_if_it_is_latest_version(spark, tmp_path):
    backfill_time = day(10)
    raw_markets = [
        market("earlier", status="closed"),
        market("later", status="closed", at=day(11)),
        market("greater text", status="closed", at=backfill_time),
        raw_row(
            {"a": 0, **market_document("lesser text", status="closed")}, backfill_time
        ),
    ]
    tickers = ["earlier", "later", "greater text", "lesser text"]
    pages = make_pages(markets=[market_document(ticker) for ticker in tickers])
    data_dir = write_tables(
        tmp_path,
        raw_markets=raw_markets,
        raw_events=[event("EV")],
        api_pages=pages,
        ingestion_metadata=WATERMARKS,
    )
    scored = dict(
        values(backfill_run(spark, data_dir, backfill_time), "ticker", "scored_after")
    )
    assert scored == {"earlier": 1, "later": 0, "greater text": 0, "lesser text": 1}


def test_backfill_handles_nulls_and_duplicate_rows(spark, tmp_path):
    # Synthetic data: rows with a null timestamp or ticker, and payloads that are not valid JSON.
    raw_markets = [
        (None, None, json.dumps(market_document("unstamped", status="closed"))),
        market("not saved", status=None, event_ticker=None),
        market("moved", status="closed", event_ticker="NAMED EARLIER"),
        market("moved", event_ticker="LOST", at=day(1)),
        market(None, event_ticker="LOST", at=day(2)),
        *((day(1), "odd", payload) for payload in (None, "", "{")),
    ]
    pages = make_pages(
        markets=[market_document("unstamped"), market_document(None)],
        events=[event_document("LOST", "Climate")],
    )
    data_dir = write_tables(
        tmp_path,
        raw_markets=raw_markets * 2,
        raw_events=[event("EV"), event(None)] * 2,
        api_pages=pages * 2,
        ingestion_metadata=WATERMARKS,
    )
    repaired_df = backfill_run(spark, data_dir)
    assert values(repaired_df, *repaired_df.columns) == [
        ("events", "LOST", 1, 1, 2, 2, "Other", "Climate"),
        ("markets", "not saved", None, None, 0, 0, None, None),
        ("markets", "unstamped", 0, 1, 0, 1, None, "Politics"),
    ]


@pytest.mark.parametrize("incremental", [False, True])
def test_backfill_into_withdrawn_batch_is_excluded_from_marts(
    spark, tmp_path, incremental
):
    raw_markets = [
        market("good"),
        market("overdue", status="closed"),
        market("bad", at=day(10)),
    ]
    data_dir = write_tables(
        tmp_path / "data", raw_markets=raw_markets, ingestion_metadata=WATERMARKS
    )
    warehouse = Warehouse.scratch(spark, data_dir)
    withdraw(
        warehouse,
        {MARKETS: make_df(spark, "batch_id string", [(day(10).isoformat(),)])},
    )
    pages_df = make_input_df(
        spark, "api_pages", make_pages(markets=[market_document("overdue")])
    )
    backfill(warehouse, pages_df, day(10), incremental)
    assert warehouse.loaded(MARKETS.raw_table).count() == 1
    assert values(marts.read_mart(warehouse, marts.DETAILS), MARKETS.key) == ["good"]


def test_withdrawal_reads_raw_json_only_to_quarantine_restate_and_compare(raw_scans):
    for scans in raw_scans(partial(withdraw_batches, month=JANUARY)):
        assert ["raw_json" in read_schema for read_schema in scans] == [
            False,
            True,
            True,
            True,
        ]


def test_withdrawal_handles_nulls_and_duplicate_rows(spark, tmp_path):
    # Synthetic data: rows with a null timestamp or ticker, and payloads that are not valid JSON.
    raw_markets = [
        raw_row(market_document("reverted", status="open"), day(-5), "early"),
        *(
            raw_row(market_document(t), day(1), "bad")
            for t in ("reverted", "kept", "unstamped")
        ),
        raw_row(market_document("removed"), day(40), "bad"),
        raw_row(market_document("kept"), day(40), "late"),
        raw_row(market_document("untouched", event_ticker=None), day(40), "late"),
        (None, "early", json.dumps(market_document("unstamped"))),
        (day(1), None, json.dumps(market_document("no batch"))),
        raw_row(market_document(None), day(-5), "early"),
        *((day(1), "bad", payload) for payload in (None, "", "{")),
    ]
    raw_events = [
        raw_row(event_document("EV", "Climate"), day(-5), "bad"),
        raw_row(event_document("EV", "Sports"), day(1), "late"),
    ]
    data_dir = write_tables(
        tmp_path, raw_markets=raw_markets * 2, raw_events=raw_events
    )
    effects_df = withdraw_batches(spark, data_dir, JANUARY)
    assert values(effects_df, *effects_df.columns) == [
        ("events", "EV", 1, "reverted", "bad", 5, 3, "Sports", "Climate"),
        ("markets", None, 6, "reverted", "early", 0, 1, None, "Climate"),
        ("markets", "kept", 2, "kept", "late", 1, 1, "Sports", "Climate"),
        ("markets", "removed", 2, "removed", None, 1, 0, "Sports", None),
        ("markets", "reverted", 2, "reverted", "early", 1, 0, "Sports", None),
        ("markets", "unstamped", 2, "reverted", "early", 1, 1, "Sports", "Climate"),
    ]
