"""Test mart categorization, scoring and rounding on inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    collect_by_key,
    day,
    make_market_details,
    event,
    market,
    collect_dicts,
    make_staged_dfs,
    values,
)
from truecurve.models import marts


def test_category_comes_from_event_with_fallback_to_first_matching_rule(spark):
    expected = {
        "NBA-declared": ("Culture", "event"),
        "NBA-empty": ("", "event"),
        "NBA-undeclared": ("Sports", "rule"),
        "BTC-vs-NBA": ("Sports", "rule"),
        "NETHERLANDS": ("Crypto", "rule"),
        "INFLATION": ("Sports", "rule"),
        "GRAMMY": ("Entertainment", "rule"),
        "nba": ("Other", "rule"),
        None: ("Other", "rule"),
    }
    markets = [
        market(str(ticker), event_ticker=ticker, category="Ignored")
        for ticker in expected
    ]
    events = [
        event("NBA-declared", "Culture"),
        event("NBA-empty", ""),
        event("NBA-undeclared", None),
    ]
    rows = collect_by_key(
        marts.with_category(*make_staged_dfs(spark, markets, [*events, event(None)])),
        "event_ticker",
    )
    actual = {
        key: (row["category"], row["category_source"]) for key, row in rows.items()
    }
    assert actual == expected
    assert {key for key, row in rows.items() if row["has_event"]} == set(
        list(expected)[:3]
    )


def test_scores_only_markets_whose_latest_version_has_outcome_and_price(spark):
    markets = [
        *(
            market(status, status=status)
            for status in ("determined", "finalized", "Settled", "closed")
        ),
        *(
            market(f"result {result}", result=result)
            for result in ("no", "YES", "void", "", None)
        ),
        market("untraded", None),
        market("reopened"),
        market("reopened", status="open", at=day(1)),
        market(None),
    ]
    scored_tickers = values(make_market_details(spark, markets), "market_ticker")
    assert scored_tickers == [None, "determined", "finalized", "result no"]


def test_bucket_lower_bounds_are_inclusive(spark):
    expected = {
        -5: "00-10%",
        0: "00-10%",
        9.9999: "00-10%",
        10: "10-20%",
        30: "30-40%",
        70: "70-80%",
        89.9999: "80-90%",
        90: "90-100%",
        100: "90-100%",
        999999: "90-100%",
    }
    details = make_market_details(
        spark, [market(str(price), price) for price in expected]
    )
    assert dict(values(details, "market_ticker", "probability_bucket")) == {
        str(price): label for price, label in expected.items()
    }


def test_market_details_derived_columns(spark):
    year_end_market = market(
        "A",
        29,
        "no",
        title="Title",
        volume=2**40,
        close_time="2024-12-31T23:30:00-05:00",
    )
    rows = collect_by_key(
        make_market_details(
            spark, [year_end_market, market("B", 120, close_time=None)]
        ),
        "market_ticker",
    )
    assert (rows["A"]["predicted_prob"], rows["A"]["brier_score"]) == (0.29, 0.0841)
    assert (rows["A"]["close_date"], rows["A"]["close_year"]) == (
        date(2024, 12, 31),
        2024,
    )
    assert rows["A"]["volume"] == 2**40
    assert (rows["B"]["predicted_prob"], rows["B"]["brier_score"]) == (1.2, 0.04)
    assert rows["B"]["close_day"] is None


def test_ties_round_away_from_zero(spark):
    prices = [75] * 7 + [76]
    markets = [
        market(f"M{i}", price, "yes" if i < 6 else "no")
        for i, price in enumerate(prices)
    ]
    [row] = collect_dicts(marts.calibration_curve(make_market_details(spark, markets)))
    assert (row["avg_predicted_prob"], row["calibration_error"]) == (0.7513, -0.0013)


@pytest.mark.parametrize(
    ("odd_one", "spread"), [(2, 0.0002), (98, 0.4802), (16, 0.0128)]
)
def test_stddev_rounds_half_up(spark, odd_one, spread):
    """With three equal scores and one outlier, the stddev is half the gap: a rounding tie here."""
    markets = [
        market(f"M{i}", price, "no") for i, price in enumerate([1, 1, 1, odd_one])
    ]
    [row] = collect_dicts(
        marts.category_calibration(make_market_details(spark, markets))
    )
    assert row["stddev_brier_score"] == spread


def test_single_market_has_null_stddev_and_aggregates_skip_nulls(spark):
    [row] = collect_dicts(
        marts.category_calibration(
            make_market_details(spark, [market("A", close_time=None)])
        )
    )
    assert (row["stddev_brier_score"], row["earliest_market"], row["total_volume"]) == (
        None,
    ) * 3


def test_extreme_prices_and_volumes_do_not_overflow(spark):
    markets = [market(f"M{i}", "-999999.9999", volume=10**20 - 1) for i in range(3)]
    [row] = collect_dicts(
        marts.category_calibration(make_market_details(spark, markets))
    )
    assert (row["avg_predicted_prob"], row["avg_brier_score"]) == (
        -10000.0,
        100020000.98,
    )
    assert row["total_volume"] == Decimal(3 * (10**20 - 1))


def test_summary_marts_are_sorted(spark, messy_dir):
    market_counts = [
        row["total_markets"]
        for row in collect_dicts(marts.mart_calibration(spark, messy_dir))
    ]
    curve = collect_dicts(marts.mart_calibration_buckets(spark, messy_dir))
    sort_keys = [(row["category"].encode(), row["probability_bucket"]) for row in curve]
    assert market_counts == sorted(market_counts, reverse=True)
    assert sort_keys == sorted(sort_keys)
    assert sum(market_counts) == sum(row["num_markets"] for row in curve)
