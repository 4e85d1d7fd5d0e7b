"""Reports on nested market terms: strike thresholds and combination bet legs.

Input markets must be staged as ``FULL_MARKETS``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    json_array_length,
    lit,
    when,
)

from truecurve.functions.conversions import to_decimal
from truecurve.functions.scoring import (
    SCORE_INPUTS,
    SCORE_COLUMNS,
    is_scorable,
    is_uncertain,
)
from truecurve.models.marts import score_markets, with_category
from truecurve.models.staging import read_staged
from truecurve.operators.ordered import OrderedGroups, previous_non_null
from truecurve.schemas import EVENTS, FULL_MARKETS


def check_ladders(markets: DataFrame, events: DataFrame) -> DataFrame:
    """Check monotonicity per event with scorable "x or above" markets at two or more strikes.

    A higher strike cannot be more likely than a lower one. A strike is a price inversion if its
    minimum price exceeds the maximum at the previous priced strike. Outcomes contradict each other
    if a yes has a strike at or above a no. Prices of 0 indicate untraded markets and are ignored.
    """
    strike = from_json("strike", "kind string, floor variant")
    threshold = expr(to_decimal("strike.floor", "decimal(30,8)"))
    price = when(col("last_price") > 0, col("last_price"))
    strike_stats = (
        markets.filter(is_scorable())
        .withColumn("strike", strike)
        .withColumn("threshold", when(col("strike.kind") == "greater", threshold))
        .dropna(subset=["event_ticker", "threshold"])
        .groupBy("event_ticker", "threshold")
        .agg(
            F.min(price).alias("cheapest"),
            F.max(price).alias("dearest"),
            bool_or(col("result") == "yes").alias("reached"),
            bool_or(col("result") == "no").alias("missed"),
        )
    )
    ordered_strikes = OrderedGroups.of(strike_stats, ["event_ticker"], ["threshold"])
    price_increase = col("cheapest") - col("dearest_below")
    max_yes_strike = F.max(when(col("reached"), col("threshold")))
    min_no_strike = F.min(when(col("missed"), col("threshold")))
    metrics = {
        "rungs": count("*"),
        "price_inversions": count_if(price_increase > 0),
        "largest_inversion": F.max(when(price_increase > 0, price_increase)),
        "outcomes_contradict": coalesce(max_yes_strike >= min_no_strike, lit(False)),
    }
    with_prev_price = ordered_strikes.looking(
        dearest_below=previous_non_null(col("dearest"))
    )
    ladders = with_prev_price.summarize(**metrics).filter(col("rungs") > 1)
    return with_category(ladders, events).select("event_ticker", "category", *metrics)


def score_by_leg_count(markets: DataFrame) -> DataFrame:
    """Compute mean scores and the yes payout ratio of combination bets, grouped by leg count.

    Only includes prices strictly between 0 and 100 cents, since nothing is staked at other prices.
    """
    leg_count = json_array_length("legs")
    return (
        score_markets(markets)
        .filter(is_uncertain() & (leg_count > 0))
        .groupBy(leg_count.alias("legs"))
        .agg(
            count("*").alias("markets"),
            *(avg(score).alias(f"avg_{score}") for score in SCORE_COLUMNS),
            (F.sum("actual_outcome") / F.sum("predicted_prob")).alias(
                "yes_payout_ratio"
            ),
        )
    )


def strike_ladder_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each event's prices and outcomes are non-increasing as the strike rises."""
    markets = read_staged(
        spark, data_dir, FULL_MARKETS, ["event_ticker", "strike", *SCORE_INPUTS]
    )
    return check_ladders(markets, read_staged(spark, data_dir, EVENTS, ["category"]))


def combo_calibration_by_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether overpricing of combination bets increases with leg count."""
    return score_by_leg_count(
        read_staged(spark, data_dir, FULL_MARKETS, ["legs", *SCORE_INPUTS])
    )
