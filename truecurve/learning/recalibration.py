"""Recalibration models that map prices to the observed probability of a yes outcome.

Spark first aggregates markets to counts per price level, and the solvers see only those counts.
They are nested functions so that they are serialized by value and the package does not need to be
installed on the executors.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnotnull, when, zeroifnull

from truecurve.analytics.accuracy import aggregate_by_price
from truecurve.functions.scoring import clamp, exact_price, is_uncertain, squared
from truecurve.functions.times import month_start
from truecurve.models.marts import (
    MART_INPUTS,
    market_details,
    read_details,
    unresolved_markets,
)
from truecurve.models.staging import read_staged
from truecurve.operators.frames import union_all
from truecurve.operators.joins import lookup
from truecurve.operators.ordered import OrderedGroups, previous_non_null
from truecurve.schemas import EVENTS, MARKETS
from truecurve.session import materialize, materialize_all
from truecurve.sources.warehouse import Warehouse

ISOTONIC_MAP = "isotonic_recalibration"

# Shrinkage prior: a pseudo-count of perfectly priced markets added to each correction.
PRIOR_MARKETS = 20


def fit_logistic(details: DataFrame) -> DataFrame:
    """Fit a logistic regression on the log-odds of the price for each category.

    A slope above 1 means that prices are underconfident. A unit ridge penalty shrinks the fit
    towards the uncorrected prices and keeps it finite for any data. There are fewer than a million
    price levels strictly between 0 and 1, so a category's levels fit in one task.
    """
    schema = (
        "category string, markets bigint, intercept double, slope double, "
        "log_loss_before double, log_loss_after double"
    )

    def fit_category(levels: pd.DataFrame) -> pd.DataFrame:
        levels = levels.sort_values("predicted_prob")
        p, n, yes = (
            levels[["predicted_prob", "markets", "yes_markets"]].to_numpy(float).T
        )
        design = np.column_stack([np.ones_like(p), np.log(p) - np.log1p(-p)])
        prior_weights = np.array([0.0, 1.0])

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return yes @ np.logaddexp(0, -logits) + (n - yes) @ np.logaddexp(0, logits)

        def objective(weights: np.ndarray) -> float:
            return loss(weights) + np.sum((weights - prior_weights) ** 2) / 2

        weights = prior_weights
        for _ in range(200):
            q = np.exp(-np.logaddexp(0, -design @ weights))
            gradient = design.T @ (n * q - yes) + weights - prior_weights
            step = np.linalg.solve(
                (design.T * (n * q * (1 - q))) @ design + np.eye(2), gradient
            )
            # Backtrack if the Newton step overshoots, allowing for rounding error near the minimum.
            while objective(weights - step) > objective(weights) * (1 + 1e-13):
                step /= 2
            weights = weights - step
            if np.abs(step).max() < 1e-12:
                break
        loss_before = loss(prior_weights) / n.sum()
        row = [levels["category"].iloc[0], int(n.sum()), *weights, loss_before]
        return pd.DataFrame([[*row, min(loss_before, loss(weights) / n.sum())]])

    levels = aggregate_by_price(details.where(is_uncertain()), "category")
    return levels.groupBy("category").applyInPandas(fit_category, schema)


def fit_isotonic(details: DataFrame) -> DataFrame:
    """Fit a non-decreasing least-squares map from price to yes probability for each category.

    Uses the pool adjacent violators algorithm (PAVA). The result does not depend on the pooling
    order, so each 100-cent range, which has at most a million levels, is pooled independently
    first, and a second pass pools the few remaining blocks.
    """

    def run_pava(levels: pd.DataFrame) -> pd.DataFrame:
        levels = levels.sort_values("predicted_prob")
        blocks: list[tuple[int, int, int]] = []
        for n, yes in zip(levels["markets"].tolist(), levels["yes_markets"].tolist()):
            width = 1
            while blocks and blocks[-1][1] * n >= yes * blocks[-1][0]:
                previous = blocks.pop()
                n = n + previous[0]
                yes = yes + previous[1]
                width = width + previous[2]
            blocks.append((n, yes, width))
        sizes, yes_counts, widths = np.array(blocks).T
        block_starts = levels["predicted_prob"].to_numpy()[np.cumsum(widths) - widths]
        return levels.assign(
            block=np.repeat(block_starts, widths),
            fitted_prob=np.repeat(yes_counts / sizes, widths),
        )

    schema = (
        "category string, predicted_prob double, markets bigint, yes_markets bigint, "
        "block double, fitted_prob double"
    )
    by_range = aggregate_by_price(details, "category").groupBy(
        "category", floor("predicted_prob")
    )
    levels = materialize(by_range.applyInPandas(run_pava, schema).drop("fitted_prob"))
    blocks = levels.groupBy("category", col("block").alias("predicted_prob")).agg(
        F.sum("markets").alias("markets"), F.sum("yes_markets").alias("yes_markets")
    )
    fitted = (
        blocks.groupBy("category")
        .applyInPandas(run_pava, schema)
        .select("category", col("predicted_prob").alias("block"), "fitted_prob")
    )
    return lookup(levels, fitted, ["category", "block"]).select(
        "category",
        exact_price().alias("last_price"),
        "markets",
        (col("yes_markets") / col("markets")).alias("yes_rate"),
        "fitted_prob",
    )


def apply_isotonic(markets: DataFrame, fitted: DataFrame) -> DataFrame:
    """Add ``fitted_prob`` from a fitted isotonic map, by ``category`` and ``last_price``.

    Each price uses the nearest fitted price at or below it, falling back to the lowest. The result
    is null if the price is null or the category is not in the map.
    """
    keys = ["category", "last_price"]
    query_prices = markets.select(*keys).dropna().distinct()
    points = union_all([fitted.select(*keys, "fitted_prob"), query_prices])
    price_grid = points.groupBy(*keys).agg(F.max("fitted_prob").alias("learned"))
    ordered = OrderedGroups.of(price_grid, ["category"], ["last_price"])
    steps = ordered.looking(below=previous_non_null(col("learned")))
    min_probs = fitted.groupBy("category").agg(F.min("fitted_prob").alias("lowest"))
    prob = coalesce("learned", "below", "lowest").alias("fitted_prob")
    return lookup(
        markets, lookup(steps.rows, min_probs, ["category"]).select(*keys, prob), keys
    )


def backtest_corrections(
    details: DataFrame, prior_markets: int = PRIOR_MARKETS
) -> DataFrame:
    """Compute monthly Brier scores with and without a correction fitted on earlier months.

    A market's correction is the shrunken mean error of its category and decile over prior months.
    """
    keys = ["category", "probability_bucket", "month_start"]
    with_month = details.where(isnotnull("close_date")).withColumn(
        "month_start", month_start("close_date")
    )
    levels = materialize(aggregate_by_price(with_month, *keys))
    p = col("predicted_prob")
    markets = col("markets")
    yes = col("yes_markets")

    month_window = Window.partitionBy(*keys[:2]).orderBy("month_start")
    history_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    history_count = zeroifnull(F.sum("markets").over(history_window))
    correction = zeroifnull(F.sum("error").over(history_window)) / (
        history_count + prior_markets
    )
    corrections = (
        levels.groupBy(*keys)
        .agg(F.sum(markets).alias("markets"), F.sum(yes - markets * p).alias("error"))
        .select(*keys, history_count.alias("history"), correction.alias("correction"))
    )

    def mean_brier(forecast: Column) -> Column:
        total = F.sum(yes * squared(1 - forecast) + (markets - yes) * squared(forecast))
        return total / F.sum(markets)

    return (
        lookup(levels, corrections, keys)
        .groupBy("month_start")
        .agg(
            F.sum(markets).alias("markets"),
            F.sum(when(col("history") > 0, markets).otherwise(0)).alias(
                "markets_with_history"
            ),
            mean_brier(p).alias("brier_before"),
            mean_brier(clamp(p + col("correction"))).alias("brier_after"),
        )
    )


def logistic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether each category's prices are biased, underconfident or overconfident."""
    return fit_logistic(read_details(spark, data_dir))


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each category's isotonic map from price to yes probability."""
    fitted = fit_isotonic(read_details(spark, data_dir))
    return Warehouse.scratch(spark).table(ISOTONIC_MAP).replace(fitted)


def recalibrated_open_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unresolved market's yes probability from past outcomes at similar prices."""
    markets, events = materialize_all(
        read_staged(spark, data_dir, MARKETS, MART_INPUTS),
        read_staged(spark, data_dir, EVENTS, ["category"]),
    )
    fitted = materialize(fit_isotonic(market_details(markets, events)))
    corrected = apply_isotonic(unresolved_markets(markets, events), fitted)
    return corrected.select(
        "market_ticker", "category", "status", "predicted_prob", "fitted_prob"
    )


def walk_forward_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether correcting prices by past calibration errors improves Brier scores."""
    return backtest_corrections(read_details(spark, data_dir))
