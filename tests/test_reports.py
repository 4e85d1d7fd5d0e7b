"""Test reports built from the stored mart, and the comparison and market-term analytics."""

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_market_details,
    event,
    market,
    make_raw_df,
    collect_dicts,
    run_reference_sql,
    make_staged_dfs,
    values,
)
from truecurve import cross_checks
from truecurve.analytics.comparisons import adjust_for_price_mix, weigh_events_equally
from truecurve.analytics.market_terms import score_by_leg_count, check_ladders
from truecurve.catalog import JOBS
from truecurve.models.incremental import refresh_models
from truecurve.models.staging import stage_feed
from truecurve.plans.reports import REPORTS, store_reports
from truecurve.schemas import FULL_MARKETS
from truecurve.sources.warehouse import Warehouse


def test_stored_reports_match_corresponding_jobs(spark, tmp_path, messy_dir):
    assert set(REPORTS) < set(JOBS)
    warehouse = Warehouse(spark, str(tmp_path), messy_dir)
    refresh_models(warehouse)
    for name, report_df in store_reports(warehouse, list(REPORTS)).items():
        if name in cross_checks.definitions():
            expected = run_reference_sql(name, messy_dir)
        else:
            expected = collect_dicts(JOBS[name](spark, messy_dir))
        assert_same_rows(collect_dicts(report_df), expected)


def test_reports_require_built_marts(warehouse):
    with pytest.raises(FileNotFoundError, match="not been built"):
        store_reports(warehouse, ["biggest_upsets"])


def test_large_event_has_same_weight_as_standalone_market(spark):
    event_markets = [market(f"M{n}", 50, "no") for n in range(98)]
    standalone_markets = [
        market(ticker, 50, "yes", event_ticker=None) for ticker in ("lone", None)
    ]
    [row] = collect_dicts(
        weigh_events_equally(
            make_market_details(spark, event_markets + standalone_markets)
        )
    )
    assert (row["markets"], row["events"], row["event_weight"]) == (100, 3, 3)
    assert row["avg_actual_outcome"] == pytest.approx(2 / 3)


def test_excess_brier_score_controls_for_price_mix(spark):
    prices_by_category = {"easy": [90, 90, 90, 50], "hard": [90, 50, 50, 50]}
    markets = [
        market(f"{name}{n}", price, event_ticker=name)
        for name, prices in prices_by_category.items()
        for n, price in enumerate(prices)
    ]
    details_df = make_market_details(
        spark, markets, [event(name, name) for name in prices_by_category]
    )
    rows = collect_by_key(adjust_for_price_mix(details_df), "category")
    assert rows["easy"]["avg_brier_score"] < rows["hard"]["avg_brier_score"]
    assert [row["excess_brier_score"] for row in rows.values()] == pytest.approx([0, 0])


def test_ladders_are_checked_in_strike_order(spark):
    ladders = {
        "sound": [(9, 80, "yes"), (10, 0, "yes"), (100, 80, "no"), ("n/a", 99, "yes")],
        "inverted": [(-1, 40, "yes"), (0.5, 0, "no"), (2, 55, "no"), (3, 60, "no")],
        "contradictory": [(1, 60, "no"), (2, 40, "yes")],
        "one rung": [(1, 10, "no"), (1, 90, "yes")],
    }
    rows = [
        market(
            f"{name}{n}",
            *price_and_result,
            event_ticker=name,
            strike={"kind": "greater", "floor": floor},
        )
        for name, strikes in ladders.items()
        for n, (floor, *price_and_result) in enumerate(strikes)
    ]
    _, empty_events_df = make_staged_dfs(spark, [])
    result_df = check_ladders(
        stage_feed(make_raw_df(spark, rows), FULL_MARKETS), empty_events_df
    ).drop("category")
    assert values(result_df, *result_df.columns) == [
        ("contradictory", 2, 0, None, True),
        ("inverted", 4, 2, 15, False),
        ("sound", 3, 0, None, False),
    ]


def test_only_non_empty_leg_arrays_count_as_combinations(spark):
    legs = [[1, 2], [{}, None], list(range(300)), [], None, "two", {"a": 1}]
    rows = [market(f"M{n}", 25, legs=value) for n, value in enumerate(legs)]
    result_df = score_by_leg_count(stage_feed(make_raw_df(spark, rows), FULL_MARKETS))
    assert values(result_df, "legs", "markets", "yes_payout_ratio") == [
        (2, 2, 4),
        (300, 1, 4),
    ]
