"""Test jobs on small synthetic inputs against hand-calculated results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    day,
    event,
    market,
    raw_row,
    collect_dicts,
    write_tables,
)
from truecurve.catalog import JOBS

EXAMPLES = {}

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
FIRST_BATCH = day(0).isoformat()


def example(job, expected_rows, where="true", **tables):
    """Register a job's input tables and expected rows, each listing all columns in order."""
    EXAMPLES[job] = (expected_rows, where, tables)


def make_market_history(ticker, *states):
    """Build one market version per day from (status, result) pairs."""
    return [
        market(ticker, 50, result, day(n), status=s)
        for n, (s, result) in enumerate(states)
    ]


def make_markets(*price_results, **fields):
    """Build one market per (price, result) pair."""
    return [
        market(f"{fields}{n}", *pair, **fields) for n, pair in enumerate(price_results)
    ]


OPEN = ("open", None)
YES = ("settled", "yes")
NO = ("settled", "no")

example(
    "market_status_history",
    [
        ("A", day(0), day(2), "open", None, 2, False),
        ("A", day(2), day(3), "open", "", 1, False),
        ("A", day(3), None, "open", None, 1, True),
    ],
    raw_markets=make_market_history("A", OPEN, OPEN, ("open", ""), OPEN) * 2
    + make_market_history(None, OPEN),
)
example(
    "event_category_history",
    [("E", day(0), day(5), "Sports", 2, False), ("E", day(5), None, None, 1, True)],
    raw_events=[
        event("E", "Sports"),
        event("E", "Sports", day(1)),
        event("E", None, day(5)),
    ],
)
example(
    "result_revisions",
    [
        ("flipped", "yes", day(1), "no", 1, 1, True),
        ("reopened", "no", day(0), "no", 0, 1, False),
    ],
    raw_markets=make_market_history("flipped", OPEN, YES, OPEN, NO)
    + make_market_history("reopened", NO, ("settled", "void"))
    + make_market_history("steady", OPEN, YES, YES),
)
example(
    "recategorized_markets",
    [
        ("early", "NBA", day(0), None, "Sports", "Climate"),
        ("same day", "NBA", day(1), day(1), "Politics", "Climate"),
        ("blank", "NBA", day(3), day(2), "Sports", "Climate"),
    ],
    raw_markets=[
        market(ticker, at=day(n), event_ticker="NBA")
        for ticker, n in {"early": 0, "same day": 1, "blank": 3, "late": 5}.items()
    ],
    raw_events=[
        event("NBA", c, day(n)) for c, n in [("Politics", 1), (None, 2), ("Climate", 4)]
    ],
)
example(
    "calibration_as_of_month",
    [
        (JANUARY, "Other", 2, 0.5, 0.5, 0.16),
        (FEBRUARY, "Politics", 2, 0.5, 0.5, 0.16),
        (MARCH, "Politics", 1, 0.6, 1.0, 0.16),
    ],
    raw_markets=[
        market("A", 60),
        market("B", 40, "no"),
        market("B", status="open", at=day(60)),
    ],
    raw_events=[event("EV", at=datetime(2025, 2, 1))],
)
example(
    "compact_raw_markets",
    [
        (None, 1, day(0), day(1), day(1).isoformat(), 3, "[]"),
        (None, 2, day(1), day(1), day(1).isoformat(), 1, "{}"),
        (None, 3, day(2), day(2), day(2).isoformat(), 1, "[]"),
    ],
    raw_markets=[raw_row("{}", day(1)), *(raw_row("[]", day(n)) for n in (0, 0, 1, 2))],
)
example(
    "calibration_by_volume",
    [
        ("Other", 2, 2, 0.5, 0.5, 0.04, 0.35, 0.25, 0.04),
        ("Other", 0, 1, 0.5, 1.0, 0.25, None, None, None),
        ("Other", -1, 2, 0.5, 1.0, 0.25, None, None, None),
    ],
    raw_markets=[market("A", 80, volume=10), market("B", 20, "no", volume=30)]
    + [market(f"M{volume}", volume=volume) for volume in (0, None, -5)],
)
example(
    "calibration_by_lifetime",
    [("Other", tier, 1, 0.5, 1.0, 0.25) for tier in (7, 1, None)],
    raw_markets=[
        market(t, open_time=t)
        for t in ("2024-12-24T12:00", "2024-12-24T12:00:01", None)
    ],
)
example(
    "rolling_calibration",
    [
        ("Other", date(2025, 1, 1), 2, 2, 0.0, 1.0, 1.0, 1.0),
        ("Other", date(2025, 1, 30), 1, 3, 1 / 3, 1.0, 2 / 3, 2 / 3),
        ("Other", date(2025, 1, 31), 1, 2, 0.5, 0.5, 0.0, 0.5),
    ],
    raw_markets=make_markets((0, "yes"), (0, "yes"), close_time="2025-01-01")
    + make_markets((100, "yes"), close_time="2025-01-30")
    + make_markets((0, "no"), close_time="2025-01-31")
    + make_markets((50, "no"), close_time=None),
)
example(
    "calibration_cube",
    [
        (5, None, None, None, 1, 0.2, 0.0, 0.04, None),
        (5, None, MARCH, None, 1, 0.6, 1.0, 0.16, 7),
        (7, None, None, None, 2, 0.4, 0.5, 0.1, 7),
    ],
    where="rolled_up IN (5, 7)",
    raw_markets=make_markets((20, "no"), close_time=None)
    + make_markets((60, "yes"), close_time="2025-03-09", volume=7),
)
example(
    "series_leaderboard",
    [
        ("Other", "low", 5, 0.01, -0.1, 0.0844, 1),
        ("Other", "high", 5, 0.01, 0.1, 0.0844, 1),
        ("Other", "even", 5, 0.25, 0.5, 0.0844, 3),
    ],
    raw_markets=make_markets(*[(10, "no")] * 5, series_ticker="low")
    + make_markets(*[(90, "yes")] * 5, series_ticker="high")
    + make_markets(*[(50, "yes")] * 5, series_ticker="even")
    + make_markets((100, "yes"), series_ticker="short"),
)
example(
    "biggest_upsets",
    [
        ("Other", 1, "C", None, 0.03, 1.0, 0.9409, 9),
        ("Other", 2, "B", None, 0.97, 0.0, 0.9409, 5),
        ("Other", 3, None, None, 0.03, 1.0, 0.9409, 5),
    ],
    raw_markets=[market(None, 3, volume=5), market("B", 97, "no", volume=5)]
    + [market("C", 3, volume=9), market("untraded", 1, volume=0)]
    + [market("beyond", 101, "no", volume=1)],
)
example(
    "calibration_by_horizon",
    [("Other", 7, 1, 0.4, 1.0, 0.36, 0.01), ("Other", 1, 1, 0.7, 1.0, 0.09, 0.01)],
    raw_markets=[
        market("A", price, at=day(n), close_time=day(10).isoformat())
        for n, price in {3: 40, 4: 70, 8: None, 11: 90}.items()
    ],
)
example(
    "price_source_comparison",
    [("Other", 1, 20.0, 0.04, 0.25, 0.09)],
    raw_markets=[
        market(f"M{bid}", 80, previous_price=50, yes_bid=bid, yes_ask=ask)
        for bid, ask in [(60, 80), (0, 100), (70, 60), (None, 50)]
    ],
)
example(
    "longshot_returns",
    [(29, 2, 0.2925, 0.5, 1 / 0.585, 1 / 1.415)],
    raw_markets=make_markets((29, "yes"), (29.5, "no"), (0, "no"), (100, "yes")),
)
example(
    "price_change_autocorrelation",
    [("Other", 2, 1, 10.0, -1.0)],
    raw_markets=[
        market("A", price, None, day(n), status="open")
        for n, price in {0: 50, 1: 60, 2: 50, 3: 60, 5: 10, 6: 90}.items()
    ],
)
example(
    "ticker_rule_agreement",
    [
        ("Sports", "Sports", 1, True, 0.5, 0.5),
        ("Sports", "Other", 1, False, 0.5, 1.0),
        ("Economics", "Sports", 1, False, 1.0, 0.5),
    ],
    raw_events=[event("NBA", "Sports"), event("GOLF", "Sports")]
    + [event("INFLATION", "Economics"), event("MLB", None)],
)
example(
    "ticker_pattern_hits",
    [
        ("NBA", "Sports", 2, 2, 1, 1),
        ("BTC", "Crypto", 1, 0, 0, 0),
        ("ETH", "Crypto", 0, 0, 0, 0),
    ],
    where="matching_markets > 0 OR pattern = 'ETH'",
    raw_markets=[
        market(ticker, event_ticker=ticker) for ticker in ("BTC-NBA", "NBA", "eth")
    ],
    raw_events=[event("NBA", "Culture")],
)
example(
    "series_category_fill",
    [("A", "S", "Other", "Climate", 1, 2), ("B", None, "Crypto", "Crypto", 0, 0)],
    raw_markets=[market("A", series_ticker="S"), market("B", event_ticker="BTC")]
    + [market("declared", event_ticker="E0", series_ticker="S")],
    raw_events=[
        event(f"E{n}", c) for n, c in enumerate(["Sports", "Climate", "", "", None])
    ],
)
example(
    "orphan_event_backlog",
    [("NBA ", 2, 1, 7, day(0), "Sports")],
    raw_markets=[
        market("moved", event_ticker="NBA "),
        market("moved", event_ticker="NBA", at=day(1)),
        market("A", event_ticker="NBA ", at=day(2), volume=7),
        market("B", event_ticker="NBA ", at=day(2), status="open"),
    ],
    raw_events=[event("NBA")],
)
example(
    "unsettled_refetch_list",
    [
        (ticker, "EV", "open", datetime(2024, 12, 31, 12), 4, ticker == "reopened")
        for ticker in ("stuck", "reopened")
    ],
    raw_markets=make_market_history("stuck", OPEN)
    + make_market_history("reopened", YES, OPEN)
    + make_market_history("done", OPEN, NO)
    + [market("at the mark", status="open", close_time=day(3).isoformat())],
    ingestion_metadata=[("markets", day(3), None, None, None)],
)
example(
    "scoring_funnel",
    [
        ("Other", "not_settled", 1, 0.25, 3),
        *(
            ("Other", stage, 1, 0.25, None)
            for stage in ("no_outcome", "no_price", "scored")
        ),
    ],
    raw_markets=make_markets((None, "YES"), (None, "no"), (0, "no"))
    + make_markets((None, None), status=None, volume=3),
)
example(
    "market_sanity_audit",
    [
        ("A", "crossed_quote", FIRST_BATCH, True),
        ("A", "sides_disagree", FIRST_BATCH, True),
        ("B", "price_range", FIRST_BATCH, False),
        ("B", "price_without_trades", FIRST_BATCH, False),
        ("C", "negative_volume", FIRST_BATCH, True),
        ("C", "settlement_mismatch", FIRST_BATCH, True),
    ],
    raw_markets=[
        market("A", yes_bid=60, yes_ask=50, no_ask=45),
        market("B", 101, status="open", volume=0),
        market("C", volume=-1, settlement_value=0),
        market("sound", yes_bid=40, no_ask=60, settlement_value=100),
    ],
)
example(
    "dollar_price_mismatches",
    [
        ("M50", FIRST_BATCH, 50, 40, "conflict", True),
        ("MNone", FIRST_BATCH, None, 40, "recoverable", True),
    ],
    raw_markets=[
        market(f"M{cents}", cents, last_price_dollars="0.40")
        for cents in (40, 50, None)
    ],
)
example(
    "cast_failures",
    [
        ("markets", "last_price", "n/a", 3, 1, day(0), day(2)),
        ("events", "mutually_exclusive", "", 1, 1, day(0), day(0)),
    ],
    raw_markets=[
        market(t, "n/a", at=day(n), volume=2.5) for n, t in enumerate(["A", "A", None])
    ],
    raw_events=[event("E", mutually_exclusive="")],
)
example(
    "same_load_conflicts",
    [
        ("markets", "A", day(0), 3, 2, True, False),
        ("events", "E", day(0), 2, 1, False, True),
    ],
    raw_markets=[market("A"), market(None)] * 2
    + [market("A", 60), market("A", at=day(1))],
    raw_events=[event("E")] * 2,
)
example(
    "schema_drift_profile",
    [
        ("events", "a", "number", 2, 0.5, day(0), day(2)),
        ("events", "a", "string", 1, 0.25, day(1), day(1)),
        ("events", "A", "object", 1, 0.25, day(2), day(2)),
    ],
    raw_events=[
        raw_row(json.dumps(document), day(n))
        for n, document in enumerate(
            [{"a": 1}, {"a": "1"}, {"a": 0.5, "A": {"b": 1}}, {}, []]
        )
    ],
)
example(
    "batch_audit",
    [
        ("markets", FIRST_BATCH, 3, 2, 2, 2, 1, 2, "ok"),
        ("markets", day(1).isoformat(), 2, 2, 1, 0, 1, 0, "unlogged"),
        ("events", "lost", 0, 0, 0, 0, 0, 1, "no_rows"),
    ],
    raw_markets=[market(t) for t in "AAB"]
    + [market(t, at=day(1)) for t in ("A", None)],
    load_history=[(name, "markets", FIRST_BATCH, day(0)) for name in "ab"]
    + [("c", "events", "lost", day(0))],
)
example(
    "load_gaps",
    [
        ("markets", date(2025, 12, 26), date(2025, 12, 27), 2, False, 2),
        ("markets", date(2025, 12, 30), date(2026, 1, 1), 3, True, None),
    ],
    raw_markets=[market("A", at=day(n)) for n in (358, 361, 361, 362, 370)],
)
example(
    "brier_decomposition",
    [("Other", 4, 0.175, 0.05, 0.0625, 0.1875, 1 / 15, 0.2, 0.3)],
    raw_markets=make_markets((20, "no"), (20, "yes"), (90, "yes"), (90, "yes")),
)
example(
    "bucket_confidence_intervals",
    [
        ("Other", "10-20%", 1, 1, 0.1, 1 / 4.8416, 1.0, "underpriced"),
        ("Other", "50-60%", 1, 0, 0.5, 0.0, 3.8416 / 4.8416, "consistent"),
        ("Other", "90-100%", 1, 0, 0.9, 0.0, 3.8416 / 4.8416, "overpriced"),
    ],
    raw_markets=make_markets((10, "yes"), (50, "no"), (90, "no")),
)
example(
    "calibration_bias_test",
    [("Other", 4, 3, 0.3, 0.375, 1.5)],
    raw_markets=make_markets((20, "yes"), (20, "yes"), (0, "no"))
    + make_markets((20, "no"), (20, "no"), event_ticker=None),
)
example(
    "forecast_discrimination",
    [
        (scope, 3, 0.75, -math.log(0.5 * 0.5 * 0.999) / 3, 2 / 3)
        for scope in ("Other", None)
    ],
    raw_markets=make_markets((50, "yes"), (50, "no"), (100, "yes")),
)
example(
    "settlement_lag",
    [("Other", 4, 24.0, 0.0, 96.0, 96.0)],
    raw_markets=[
        market(f"M{n}", at=day(n), close_time=day(1).isoformat()) for n in (0, 1, 2, 5)
    ]
    + [
        market("M1", at=day(9), close_time=day(1).isoformat()),
        market("closed before any load"),
    ],
)
example(
    "exclusive_event_scores",
    [("EV", "Politics", 3, 1, 1.1, 0.61, "A", False)],
    raw_markets=[market("A", 40, "no"), market("B", 40), market("C", 30, "no")]
    + make_markets((50, "yes"), (50, None), event_ticker="undecided"),
    raw_events=[
        event(ticker, mutually_exclusive=True) for ticker in ("EV", "undecided")
    ],
)
example(
    "walk_forward_recalibration",
    [(JANUARY, 5, 0, 0.25, 0.25), (MARCH, 2, 1, 0.13, 0.085)],
    raw_markets=make_markets(*[(50, "yes")] * 5, close_time="2025-01-15")
    + make_markets((50, "yes"), (90, "yes"), close_time="2025-03-15"),
)
example(
    "recalibrated_open_prices",
    [("open", "Other", "open", 0.6, 0.5)],
    raw_markets=make_markets((50, "yes"), (50, "no"))
    + [market("open", 60, None, status="open")]
    + make_markets((0, None), (60, "yes"), status="closed"),
)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the examples concurrently, because small jobs spend most of their time waiting."""

    def run_example(job, folder):
        _, where, tables = EXAMPLES[job]
        return collect_dicts(
            JOBS[job](spark.newSession(), write_tables(folder, **tables)).filter(where)
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            job: pool.submit(run_example, job, tmp_path_factory.mktemp(job))
            for job in EXAMPLES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(outcomes, job):
    actual = outcomes[job].result()
    assert actual
    assert_same_rows(
        actual, [dict(zip(actual[0], row, strict=True)) for row in EXAMPLES[job][0]]
    )
