"""Scoring and overround removal for mutually exclusive events, where one market should win."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    sequence,
    sort_array,
    struct,
    when,
)

from truecurve.functions.categories import rule_category
from truecurve.functions.scoring import (
    SCORE_INPUTS,
    implied_brier,
    implied_prob,
    is_scorable,
)
from truecurve.models.staging import read_staged
from truecurve.operators.joins import lookup
from truecurve.schemas import EVENTS, MARKETS
from truecurve.session import materialize

# Far from the root, each Newton iteration reduces the error by about a factor of e. Prices have
# six digits, so this limit is ample. Remaining iterations are no-ops once the prices sum to 1.
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-13


def _filter_exclusive_events(event_stats: DataFrame, events: DataFrame) -> DataFrame:
    """Filter ``event_stats`` to mutually exclusive events with at least two ``markets``."""
    exclusive = events.filter("mutually_exclusive").select("event_ticker", "category")
    return lookup(
        event_stats.filter(col("markets") > 1), exclusive, ["event_ticker"], "inner"
    )


def score_exclusive_events(markets: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row of scores per mutually exclusive event whose markets are all scorable.

    Markets are aggregated per event before the join, so large events do not skew it.
    """
    favourite_candidate = struct(
        (-col("last_price")).alias("discount"),
        isnull("market_ticker").alias("is_unnamed"),
        "market_ticker",
        (col("result") == "yes").alias("won"),
    )
    event_stats = markets.groupBy("event_ticker").agg(
        count("*").alias("markets"),
        bool_and(is_scorable()).alias("all_scored"),
        count_if(col("result") == "yes").alias("winners"),
        F.sum(implied_prob()).cast("double").alias("prob_sum"),
        F.sum(implied_brier()).cast("double").alias("event_brier_score"),
        F.min(favourite_candidate).alias("favourite"),
    )
    return _filter_exclusive_events(event_stats.filter("all_scored"), events).select(
        "event_ticker",
        coalesce("category", rule_category()).alias("category"),
        "markets",
        "winners",
        "prob_sum",
        "event_brier_score",
        col("favourite.market_ticker").alias("favourite_ticker"),
        col("favourite.won").alias("favourite_won"),
    )


def _normalizing_exponent(price_levels: Column) -> Column:
    """Solve sum(p^k) = 1 for k, given an array of (``log_prob``, ``markets``) structs.

    The log of the sum is convex and decreasing in k, so Newton's method converges from k = 0
    without overshooting.
    """

    def newton_step(k: Column) -> Column:
        def accumulate(acc: Column, level: Column) -> Column:
            mass = level["markets"] * exp(k * level["log_prob"])
            return array(acc[0] + mass, acc[1] + mass * level["log_prob"])

        def update_state(sums: Column) -> Column:
            residual = log(sums[0])
            return _newton_state(
                k - residual * sums[0] / sums[1], F.abs(residual) < _TOLERANCE
            )

        return aggregate(
            price_levels, array(lit(0.0), lit(0.0)), accumulate, update_state
        )

    return aggregate(
        sequence(lit(1), lit(_MAX_ITERATIONS)),
        _newton_state(lit(0.0), lit(False)),
        lambda state, _: when(state["done"], state).otherwise(newton_step(state["k"])),
    )["k"]


def _newton_state(k: Column, converged: Column) -> Column:
    return struct(k.alias("k"), converged.alias("done"))


def remove_overround(markets: DataFrame, events: DataFrame) -> DataFrame:
    """Normalize each mutually exclusive event's probabilities to sum to 1 with the power method.

    Only includes events whose markets are all scorable and priced strictly between 0 and 100 cents.
    The solver runs on an event's distinct prices rather than its markets, which bounds its input
    to fewer than a million elements.
    """
    price = col("last_price")
    valid_prob = when(
        is_scorable() & (price > 0) & (price < 100), implied_prob().cast("double")
    )
    market_probs = materialize(
        markets.select(
            "market_ticker", "event_ticker", valid_prob.alias("predicted_prob")
        )
    )
    level = struct(
        log("predicted_prob").alias("log_prob"), col("count").alias("markets")
    )
    event_stats = (
        market_probs.groupBy("event_ticker", "predicted_prob")
        .count()
        .groupBy("event_ticker")
        .agg(
            F.sum("count").alias("markets"),
            bool_and(isnotnull("predicted_prob")).alias("all_usable"),
            sort_array(collect_list(level)).alias("levels"),
        )
    )
    exponents = _filter_exclusive_events(
        event_stats.filter("all_usable"), events
    ).select("event_ticker", _normalizing_exponent(col("levels")).alias("exponent"))
    with_exponents = lookup(market_probs, exponents, ["event_ticker"], "inner")
    return with_exponents.withColumn("fair_prob", F.pow("predicted_prob", "exponent"))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    markets = read_staged(spark, data_dir, MARKETS, ["event_ticker", *SCORE_INPUTS])
    return markets, read_staged(
        spark, data_dir, EVENTS, ["category", "mutually_exclusive"]
    )


def exclusive_event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exclusive event's Brier score, probability sum and whether its favourite won."""
    return score_exclusive_events(*_read_inputs(spark, data_dir))


def overround_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize market probabilities to sum to 1 within each mutually exclusive event."""
    return remove_overround(*_read_inputs(spark, data_dir))
