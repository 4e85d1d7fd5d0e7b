"""Test fitted models against optimality conditions and held-out data. Titles are synthetic."""

import random
from datetime import date
from decimal import Decimal
from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    collect_by_key,
    day,
    make_market_details,
    event,
    make_df,
    market,
    collect_dicts,
    make_staged_dfs,
    values,
)
from truecurve.learning import event_category, outcome_forecast, topics
from truecurve.learning.recalibration import apply_isotonic, fit_isotonic, fit_logistic
from truecurve.learning.series_effects import fit_series_effects
from truecurve.models.marts import read_details

SPLIT_DATE = date(2025, 7, 1)


def test_logistic_fit_minimizes_regularized_log_loss(spark):
    rng = random.Random(0)
    prices = [rng.randint(0, 100) for _ in range(2000)]
    samples_by_event = {
        "NBA": [(p, rng.random() < p**2 / (p**2 + (100 - p) ** 2)) for p in prices],
        "BTC": [(30, True)],
        "CPI": [(0.0001, True)] * 500 + [(99.9999, False)] * 500,
        "GOLD": [(p, False) for p in prices],
    }
    markets = [
        market(
            f"{ticker}{n}", price, "yes" if resolved_yes else "no", event_ticker=ticker
        )
        for ticker, samples in samples_by_event.items()
        for n, (price, resolved_yes) in enumerate(samples)
    ]
    details = make_market_details(spark, markets)
    fits = collect_by_key(fit_logistic(details), "category")
    rows = [row for row in collect_dicts(details) if 0 < row["predicted_prob"] < 1]
    for category, fit in fits.items():
        p, y = np.array(
            [
                (r["predicted_prob"], r["actual_outcome"])
                for r in rows
                if r["category"] == category
            ]
        ).T
        x = np.log(p / (1 - p))
        q = 1 / (1 + np.exp(-fit["intercept"] - fit["slope"] * x))
        gradient = [(q - y).sum() + fit["intercept"], (q - y) @ x + fit["slope"] - 1]
        assert gradient == pytest.approx([0, 0], abs=1e-6)
        assert fit["markets"] == len(p)
        assert fit["log_loss_before"] == pytest.approx(
            -np.log(np.where(y, p, 1 - p)).mean()
        )
        assert fit["log_loss_after"] == pytest.approx(
            -np.log(np.where(y, q, 1 - q)).mean()
        )
    assert len(fits) == 4
    assert fits["Sports"]["slope"] == pytest.approx(2, abs=0.25)


def test_isotonic_regression_pools_across_ranges_and_scores_unseen_prices(spark):
    outcomes = {
        -5: "yes",
        10: "no",
        20: "no",
        60: "yes",
        99: "yes",
        120: "no",
        350: "yes",
    }
    model_df = fit_isotonic(
        make_market_details(
            spark, [market(str(p), p, result) for p, result in outcomes.items()]
        )
    )
    fitted_probs = [prob for _, prob in values(model_df, "last_price", "fitted_prob")]
    assert fitted_probs == [1 / 3] * 3 + [2 / 3] * 3 + [1]
    inputs = [
        ("Other", -9),
        ("Other", 59),
        ("Other", 60),
        ("Other", 999),
        ("Other", None),
        ("Sports", 50),
    ]
    markets_df = make_df(spark, "category string, price int", inputs).withColumn(
        "last_price", col("price").cast("decimal(10,4)")
    )
    scored = collect_by_key(apply_isotonic(markets_df, model_df), "category", "price")
    assert [scored[key]["fitted_prob"] for key in inputs] == [
        1 / 3,
        1 / 3,
        2 / 3,
        1,
        None,
        None,
    ]
    assert scored["Other", 59]["last_price"] == Decimal(59)


def test_series_effects_match_dense_ridge_regression(spark, messy_dir):
    details = read_details(spark, messy_dir, "series_ticker")
    rows = [row for row in collect_dicts(details) if row["series_ticker"] is not None]
    effects = collect_dicts(fit_series_effects(details))
    factor_columns = {"series": "series_ticker", "bucket": "probability_bucket"}
    design = np.array(
        [
            [r[factor_columns[e["factor"]]] == e["factor_value"] for e in effects]
            for r in rows
        ],
        float,
    )
    residuals = np.array(
        [row["actual_outcome"] - row["predicted_prob"] for row in rows]
    )
    assert (design.sum(axis=1) == 2).all()
    expected = np.linalg.solve(
        design.T @ design + 20 * np.eye(len(effects)), design.T @ residuals
    )
    assert [e["effect"] for e in effects] == pytest.approx(expected, abs=1e-10)
    assert [e["markets"] for e in effects] == design.sum(axis=0).tolist()
    assert [e["raw_bias"] for e in effects] == pytest.approx(
        design.T @ residuals / design.sum(axis=0)
    )


def make_biased_markets(flip_later=False):
    """Build markets whose bid-ask midpoint predicts the outcome better than the last price."""
    rng, markets = random.Random(0), []
    for n in range(4000):
        fair_price = rng.randint(15, 85)
        is_holdout = n % 2
        resolved_yes = rng.random() < fair_price / 100
        quotes = {"yes_bid": fair_price - 1, "yes_ask": fair_price + 1} if n % 7 else {}
        close_time = "2025-07-01T00:00:00Z" if is_holdout else "2025-06-30T23:59:59Z"
        price = (
            fair_price + rng.randint(-14, 14)
            if n % 50 > 1
            else rng.choice([0, -5, 120])
        )
        result = "yes" if resolved_yes != bool(is_holdout and flip_later) else "no"
        markets.append(market(f"M{n}", price, result, close_time=close_time, **quotes))
    return [
        *markets,
        market(None, close_time="2025-08-01"),
        market("undated", close_time=None),
    ]


def run_forecast(spark, warehouse, markets, training_end=SPLIT_DATE):
    details = make_market_details(
        spark, markets, carry=outcome_forecast.FORECAST_INPUTS
    )
    forecast_df = outcome_forecast.backtest_forecast(warehouse, details, training_end)
    return dict(values(forecast_df, "market_ticker", "model_prob"))


def test_forecast_outperforms_noisy_price_without_label_leakage(spark, warehouse):
    baseline = run_forecast(spark, warehouse, make_biased_markets())
    [scores] = collect_dicts(warehouse.table(outcome_forecast.FORECAST_SCORES).read())
    assert len(baseline) == scores["markets"] == 2000
    assert all(0 <= prob <= 1 for prob in baseline.values())
    assert scores["model_brier_score"] < scores["market_brier_score"] - 0.005
    assert run_forecast(
        spark, warehouse, make_biased_markets(flip_later=True)
    ) == pytest.approx(baseline)

    details = make_market_details(
        spark, make_biased_markets(), carry=outcome_forecast.FORECAST_INPUTS
    )
    model_df = warehouse.table(outcome_forecast.FORECAST_MODEL).read()
    rescored = collect_by_key(
        outcome_forecast.apply_forecast(details.drop("actual_outcome"), model_df),
        "market_ticker",
    )
    assert {
        ticker: rescored[ticker]["model_prob"] for ticker in baseline
    } == pytest.approx(baseline)


def test_forecast_falls_back_to_clamped_price_without_training_data(spark, warehouse):
    markets = [
        market("A", 30, yes_bid=60, yes_ask=70),
        market("B", 120),
        market("C", -5),
    ]
    assert run_forecast(spark, warehouse, markets, date(2000, 1, 1)) == {
        "A": 0.3,
        "B": 1,
        "C": 0,
    }


def test_forecast_outperforms_market_on_sample_data(spark, large_sample_dir):
    forecast_df = outcome_forecast.learned_outcome_forecast(spark, large_sample_dir)
    [scores] = collect_dicts(outcome_forecast.evaluate_forecast(forecast_df))
    assert scores["model_brier_score"] < scores["market_brier_score"]


def make_labelled_events(test_label=None):
    templates = {
        "Climate": ("RAIN", "Rain in"),
        "Economics": ("INFLATION", "Prices in"),
        "Sports": ("CUP", "Final in"),
    }
    return [
        event(
            f"{stem}{n % 3}-{n}",
            category if n < 20 else test_label or category,
            day(10 * n),
            title=f"{title} Town",
        )
        for category, (stem, title) in templates.items()
        for n in [*range(15), *range(20, 25)]
    ]


def test_category_model_outperforms_rules_without_label_leakage(spark, warehouse):
    edge_cases = [
        event("NEW-1", None, title="More RAIN"),
        event("??", "sports", title=None, series_ticker=None),
        event(None),
    ]

    def predict(events):
        backtest_df = event_category.backtest_categories(
            warehouse, make_staged_dfs(spark, [], events)[1], SPLIT_DATE
        )
        return collect_by_key(backtest_df, "event_ticker")

    rows = predict(make_labelled_events() + edge_cases)
    test_rows = [row for row in rows.values() if row["split"] == "test"]
    assert (len(rows), len(test_rows)) == (17, 15)
    assert all(
        row["predicted_category"] == row["declared_category"] != row["rule_category"]
        for row in test_rows
    )
    assert rows["NEW-1"]["predicted_category"] == "Climate"
    assert rows["??"]["confidence"] == pytest.approx(1 / 3)
    mislabelled = predict(make_labelled_events("Crypto") + edge_cases)
    assert all(
        mislabelled[key]["predicted_category"] == row["predicted_category"]
        for key, row in rows.items()
    )

    model_df = warehouse.table(event_category.CATEGORY_MODEL).read()
    new_events_df = make_staged_dfs(spark, [], [event("CUP9-1", None, title="")])[1]
    predictions_df = event_category.predict_categories(new_events_df, model_df, [])
    assert values(predictions_df, "predicted_category") == ["Sports"]


def test_category_falls_back_to_other_without_training_data(spark, warehouse):
    events_df = make_staged_dfs(spark, [], [event("NBA", "Sports", day(300))])[1]
    predictions_df = event_category.backtest_categories(
        warehouse, events_df, SPLIT_DATE
    )
    assert values(predictions_df, "predicted_category", "confidence") == [("Other", 0)]


def test_category_model_outperforms_rules_on_sample_data(spark, sample_dir):
    rows = [
        row
        for row in collect_dicts(
            event_category.learned_event_category(spark, sample_dir)
        )
        if row["split"] == "test"
    ]
    model_correct, rule_correct = (
        sum(r[c] == r["declared_category"] for r in rows)
        for c in ("predicted_category", "rule_category")
    )
    assert model_correct > rule_correct + len(rows) / 10


def test_clustering_recovers_ground_truth_topics(spark, warehouse):
    true_topics = {
        "weather": (["RAIN", "STORM", "SNOW"], "Heavy weather warning for"),
        "votes": (["MAYOR", "COUNCIL"], "Who wins the seat of"),
        "films": (["BOXOFFICE", "PREMIERE"], "Ticket sales of the film"),
    }
    rng = random.Random(0)
    markets = [
        market(
            f"{stem}-{n}",
            event_ticker=f"{stem}{n % 3:02d}-{n}",
            title=f"{title} {''.join(rng.choices('abcdefg', k=6))}",
        )
        for stems, title in true_topics.values()
        for stem in stems
        for n in range(30)
    ]
    markets += [
        market("elsewhere", event_ticker="NBA"),
        market(None, event_ticker=None, title=None),
    ]
    events = [event("RAIN07-x", "Climate"), event("RAIN00-0", "Other")]
    stem_topics = collect_by_key(
        topics.find_topics(warehouse, *make_staged_dfs(spark, markets, events)),
        "pattern",
    )
    label_sets = [
        {stem_topics[stem]["topic"] for stem in stems}
        for stems, _ in true_topics.values()
    ]
    assert [len(labels) for labels in label_sets] == [1, 1, 1] and len(
        set.union(*label_sets)
    ) == 3
    assert "weather" in stem_topics["SNOW"]["topic_words"]
    assert stem_topics["RAIN"]["suggested_category"] == "Climate"
    assert stem_topics["SNOW"]["suggested_category"] is None
    market_topics = collect_by_key(
        warehouse.table(topics.MARKET_TOPICS).read(), "market_ticker"
    )
    assert (
        len(market_topics)
        == sum(row["markets"] for row in stem_topics.values())
        == len(markets) - 1
    )
    assert market_topics["MAYOR-3"]["topic"] == stem_topics["MAYOR"]["topic"]


def synthetic_words(count):
    return " ".join(
        "".join(letters) for letters in islice(product("abcdefghij", repeat=4), count)
    )


@pytest.mark.parametrize("count", [101, 5000])
def test_stems_with_same_title_share_named_topic_at_any_vocabulary_size(
    spark, warehouse, count
):
    markets = [
        market(stem, event_ticker=stem, title=synthetic_words(count))
        for stem in ("AA", "BB")
    ]
    topics_df = topics.find_topics(warehouse, *make_staged_dfs(spark, markets))
    assert (
        values(topics_df, "topic", "topic_words")
        == [("BB", "aaaa, aaab, aaac, aaad, aaae")] * 2
    )


def test_stems_with_same_title_cluster_together_despite_larger_dissimilar_stems(
    spark, warehouse
):
    filler_words = synthetic_words(180).split()
    titles = {"AA": ["rain snow"], "BB": ["rain snow"]}
    for n, letter in enumerate("CDEFGH"):
        cluster_words = " ".join(filler_words[30 * n : 30 * n + 30])
        titles[f"BIG{letter}"] = [f"rain snow {cluster_words}"] * 3
        titles |= {f"{letter}{suffix}X": [cluster_words] for suffix in "JKLMNOPQR"}
    markets = [
        market(f"{stem}-{n}", event_ticker=stem, title=title)
        for stem, stem_titles in titles.items()
        for n, title in enumerate(stem_titles)
    ]
    stem_topics = dict(
        values(
            topics.find_topics(warehouse, *make_staged_dfs(spark, markets)),
            "pattern",
            "topic",
        )
    )
    assert (
        stem_topics["AA"] == stem_topics["BB"] == "BB" and stem_topics["CJX"] == "BIGC"
    )
    assert len(set(stem_topics.values())) == 7


def test_forecast_outperforms_market_with_100_000_training_rows(spark, warehouse):
    """Last prices have at most two cents of noise, while quotes are centered on the fair price."""
    rng, markets = random.Random(0), []
    for n in range(150_000):
        fair_price = rng.randint(5, 95)
        close_time = "2025-06-01" if n < 100_000 else "2025-08-01"
        price_and_result = fair_price + rng.randint(-2, 2), (
            "yes" if rng.random() < fair_price / 100 else "no"
        )
        quotes = {"yes_bid": fair_price - 1, "yes_ask": fair_price + 1}
        markets.append(
            market(f"M{n}", *price_and_result, close_time=close_time, **quotes)
        )
    assert len(run_forecast(spark, warehouse, markets)) == 50_000
    [scores] = collect_dicts(warehouse.table(outcome_forecast.FORECAST_SCORES).read())
    assert scores["model_brier_score"] < scores["market_brier_score"]
