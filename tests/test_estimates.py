"""Test sketches, sampling and solvers against exact results computed in Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.support import (
    collect_by_key,
    day,
    make_market_details,
    event,
    market,
    make_raw_df,
    raw_row,
    collect_dicts,
    make_staged_dfs,
    values,
)
from truecurve.analytics import sketches
from truecurve.analytics.accuracy import measure_bias
from truecurve.analytics.distributions import brier_quantiles, equal_count_bins
from truecurve.analytics.exclusive_events import remove_overround
from truecurve.analytics.sampling import bootstrap_means, sample_strata
from truecurve.session import materialize


@pytest.fixture(scope="module")
def details(spark):
    """Market details for four skewed categories: about 6,000, 300, 2 and 1 markets."""
    rng, markets = random.Random(0), []
    for ticker, size in {"NBA": 6000, "BTC": 300, "CPI": 2, "GOLD": 1}.items():
        for i in range(size):
            price = rng.choice(
                [0, 1, 1, 99, 120, rng.randint(1, 99), round(rng.uniform(0, 100), 3)]
            )
            result = "yes" if rng.random() < price / 100 else "no"
            markets.append(market(f"{ticker}{i}", price, result, event_ticker=ticker))
    return materialize(
        make_market_details(spark, [*markets, market(None, event_ticker="BTC")])
    )


def scores_by_category(details):
    scores = defaultdict(list)
    for category, score in values(details, "category", "brier_score"):
        scores[category].append(score)
    return {
        category: np.array(category_scores)
        for category, category_scores in scores.items()
    }


@pytest.fixture(scope="module")
def feed():
    """Skewed feed rows, with event frequencies ranging from a third of all rows to one row."""
    rng = random.Random(0)
    events = (
        ["huge"] * 20_000
        + [None] * 3000
        + ["at 1%"] * 600
        + ["under 0.8%"] * 479
        + [""] * 700
    )
    events += [f"E{n}" for n in range(60_000 - len(events))]
    return [
        (f"M{rng.randrange(50_000)}", event, day(rng.choice([0, 0, 31, 400])))
        for event in events
    ]


def make_feed_df(spark, feed):
    return make_raw_df(
        spark, [raw_row({"ticker": t, "event_ticker": e}, ts) for t, e, ts in feed]
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark, feed):
    monthly_df = materialize(
        sketches.build_monthly_sketches(make_feed_df(spark, feed).coalesce(1))
    )
    estimates = collect_by_key(sketches.estimate_by_month(monthly_df), "load_month")
    assert len(estimates) == 4
    for month, row in estimates.items():
        rows = [r for r in feed if month in (None, r[2].date().replace(day=1))]
        assert row["documents"] == len(rows)
        assert row["approx_markets"] == pytest.approx(
            len({r[0] for r in rows}), rel=0.03
        )
        assert row["approx_events"] == pytest.approx(
            len({r[1] for r in rows} - {None}), rel=0.03
        )

    duplicated_df = sketches.build_monthly_sketches(
        make_feed_df(spark, feed[::-1] + feed[::2]).repartition(5)
    )
    columns = ("load_month", "approx_markets", "approx_events")
    assert values(sketches.estimate_by_month(duplicated_df), *columns) == values(
        sketches.estimate_by_month(monthly_df), *columns
    )
    [range_estimate] = collect_dicts(
        sketches.estimate_range(monthly_df, date(2025, 1, 1), date(2025, 2, 1))
    )
    assert range_estimate["approx_markets"] == pytest.approx(
        len({r[0] for r in feed if r[2] < day(99)}), rel=0.03
    )


def test_finds_heavy_hitters_within_error_bounds(spark, feed):
    heavy_hitters = collect_by_key(
        sketches.find_heavy_hitters(make_feed_df(spark, feed).repartition(7)), "ticker"
    )
    counts = Counter(event for _, event, _ in feed)
    assert set(heavy_hitters) == {"huge", "at 1%", ""}
    for ticker, row in heavy_hitters.items():
        assert (row["key_type"], row["total_rows"]) == ("event", len(feed))
        assert abs(row["approx_rows"] - counts[ticker]) <= 0.002 * len(feed)


def test_approx_quantiles_are_observed_scores_within_rank_error(details):
    category_scores = scores_by_category(details)
    rows = collect_dicts(brier_quantiles(details.repartition(5)))
    assert len(rows) == 5 * len(category_scores)
    for row in rows:
        scores = category_scores[row["category"]]
        quantile = row["percentile_no"] / 100
        assert row["markets"] == len(scores) and row["brier_score"] in scores
        assert (scores < row["brier_score"]).sum() <= (quantile + 0.002) * len(
            scores
        ) + 1
        assert (scores <= row["brier_score"]).sum() >= (quantile - 0.002) * len(
            scores
        ) - 1


def test_tied_prices_produce_empty_quantile_bins(spark):
    markets = [market(f"M{i}", price) for i, price in enumerate([5] * 7 + [40, 60, 80])]
    bins = values(
        equal_count_bins(make_market_details(spark, markets)),
        "bin_no",
        "upper_prob",
        "markets",
    )
    assert bins == [
        (1, 0.05, 7),
        *((n, 0.05, 0) for n in range(2, 8)),
        (8, 0.4, 1),
        (9, 0.6, 1),
        (10, 0.8, 1),
    ]


def test_bootstrap_matches_normal_interval_and_is_reproducible(details):
    intervals = collect_by_key(bootstrap_means(details), "category")
    for category, scores in scores_by_category(details).items():
        row = intervals[category]
        se = scores.std() / math.sqrt(len(scores))
        assert (row["markets"], row["avg_brier_score"]) == (
            len(scores),
            pytest.approx(scores.mean()),
        )
        assert (
            scores.min() - 1e-12
            <= row["brier_low"]
            <= row["brier_high"]
            <= scores.max() + 1e-12
        )
        if len(scores) >= 200:
            assert row["brier_low"] == pytest.approx(
                scores.mean() - 1.96 * se, abs=se / 2
            )
            assert row["brier_high"] == pytest.approx(
                scores.mean() + 1.96 * se, abs=se / 2
            )
    assert (
        collect_by_key(bootstrap_means(details.repartition(11)), "category")
        == intervals
    )
    assert collect_by_key(bootstrap_means(details, seed=8), "category") != intervals


def test_stratified_sample_covers_all_strata_and_weights_sum_to_population(details):
    markets = collect_by_key(details, "market_ticker")
    stratum_sizes = Counter(
        (row["category"], row["probability_bucket"]) for row in markets.values()
    )
    sample = collect_by_key(
        sample_strata(details), "category", "probability_bucket", "draw_no"
    )
    assert set(sample) == {
        (*key, n + 1)
        for key, size in stratum_sizes.items()
        for n in range(min(size, 20))
    }
    assert len({row["market_ticker"] for row in sample.values()}) == len(sample)
    for row in sample.values():
        assert row["predicted_prob"] == markets[row["market_ticker"]]["predicted_prob"]
        assert (
            row["stratum_markets"]
            == stratum_sizes[row["category"], row["probability_bucket"]]
        )
    assert sum(row["sample_weight"] for row in sample.values()) == pytest.approx(
        len(markets)
    )
    shuffled_df = details.repartition(5).sortWithinPartitions(desc("market_ticker"))
    assert (
        collect_by_key(
            sample_strata(shuffled_df), "category", "probability_bucket", "draw_no"
        )
        == sample
    )
    reseeded_df = sample_strata(details, seed=8)
    assert (
        collect_by_key(reseeded_df, "category", "probability_bucket", "draw_no")
        != sample
    )


def test_overround_is_removed_at_extreme_prices(spark):
    prices_by_event = {
        "fair": [25, 75],
        "near one": [99.9999] * 3,
        "near zero": [0.0001] * 2,
        "lopsided": [99.9999, 50, 0.0001],
        "huge": [1 + n % 99 for n in range(3000)],
        "with a sure thing": [100, 1],
    }
    markets = [
        market(f"{e}{n}", p, event_ticker=e)
        for e, prices in prices_by_event.items()
        for n, p in enumerate(prices)
    ]
    events = [event(ticker, mutually_exclusive=True) for ticker in prices_by_event]
    adjusted = remove_overround(*make_staged_dfs(spark, markets, events)).groupBy(
        "event_ticker", "exponent"
    )
    totals = collect_by_key(
        adjusted.agg(F.sum("fair_prob").alias("total")), "event_ticker"
    )
    assert {e: row["total"] for e, row in totals.items()} == dict.fromkeys(
        list(prices_by_event)[:5], pytest.approx(1, abs=1e-9)
    )
    assert totals["fair"]["exponent"] == pytest.approx(1)
    assert totals["near one"]["exponent"] == pytest.approx(
        math.log(1 / 3) / math.log(0.999999)
    )


def test_standard_error_is_zero_when_clusters_have_equal_bias(spark):
    markets = [
        market(f"M{n}", 7, "no", event_ticker=f"E{n // 3}" if n else None)
        for n in range(10)
    ]
    [row] = collect_dicts(measure_bias(make_market_details(spark, markets)))
    assert (row["clusters"], row["bias_std_error"]) == (5, pytest.approx(0, abs=1e-15))
