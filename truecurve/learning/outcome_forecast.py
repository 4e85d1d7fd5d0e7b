"""Outcome forecast that learns corrections to the last price from quotes and category.

The model predicts the market's residual with ridge regression, which minimizes the Brier score
directly and shrinks toward the price when evidence is weak. It is stored as a table of (``term``,
``value``, ``weight``) rows: one per signal, one per category and one per series.
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from truecurve.functions.scoring import clamp, has_valid_quotes, is_uncertain, squared
from truecurve.models.marts import read_details
from truecurve.operators.frames import frame_from_records, alias_columns, union_all
from truecurve.operators.joins import lookup
from truecurve.session import materialize
from truecurve.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

TRAINING_END = date(2025, 7, 1)
FORECAST_MODEL = "outcome_model"
FORECAST_SCORES = "outcome_model_scores"

# The staged columns that this model requires in the per-market mart.
FORECAST_INPUTS = ("series_ticker", "yes_bid", "yes_ask", "previous_price")

# Each L2 penalty is the outcome variance (about 0.15) divided by the prior variance of a weight.
SIGNAL_PENALTY = 2.0
GROUP_PENALTIES = {"category": 15.0, "series_ticker": 15.0}


def _clamped_prob() -> Column:
    return clamp(col("predicted_prob"))


def _logistic_slope() -> Column:
    """Return the price's derivative with respect to log-odds: largest at 0.5, zero at 0 and 1."""
    return _clamped_prob() * (1 - _clamped_prob())


def _signals() -> dict[str, Column]:
    """Return the price-correction features, each in [-1, 1] and 0 if an input is missing."""
    price = _clamped_prob()
    slope = _logistic_slope()
    is_priced = is_uncertain()
    bid, ask = (col(quote).cast("double") / 100 for quote in ("yes_bid", "yes_ask"))
    midpoint_delta = when(has_valid_quotes(), (bid + ask) / 2 - price)
    previous = col("previous_price").cast("double") / 100
    longshot_bias = slope * (2 * price - 1)
    illiquidity = when(col("volume") >= 0, 1 / sqrt(col("volume") + 1))
    signals = {
        "level": slope,
        "tilt": longshot_bias,
        "tilt_if_thin": longshot_bias * illiquidity,
        "extremity": when(is_priced, 0.1 * (1 - 2 * price)),
        "to_midpoint": when(is_priced, midpoint_delta),
        "to_previous": when(
            is_priced & (previous > 0) & (previous < 1), previous - price
        ),
        # A price at or beyond either bound usually indicates a market that never traded.
        "unpriced_low": (price == 0).cast("double"),
        "unpriced_high": (price == 1).cast("double"),
        "unpriced_midpoint": when(~is_priced, midpoint_delta),
    }
    return {name: zeroifnull(signal) for name, signal in signals.items()}


def _get_term_weights(model: DataFrame, term: str) -> DataFrame:
    return model.filter(col("term") == term).select(col("value").alias(term), "weight")


def _with_group_effect(df: DataFrame, model: DataFrame, term: str) -> DataFrame:
    adjusted_prob = col("model_prob") + _logistic_slope() * zeroifnull("weight")
    with_weights = lookup(df, _get_term_weights(model, term), [term])
    return with_weights.withColumn("model_prob", adjusted_prob).drop("weight")


def _with_signals(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    signals = _signals()
    return df.withColumn(
        "model_prob", sum((signals[n] * w for n, w in weights.items()), _clamped_prob())
    )


def train_forecast(markets: DataFrame) -> DataFrame:
    """Fit the model to scored markets that include the ``FORECAST_INPUTS`` columns.

    The signal weights solve the normal equations, which Spark aggregates in one pass. Regularized
    group effects are then fitted to the remaining residuals, first by category and then by series.
    """
    signals = _signals()
    training_data = markets.select(
        *alias_columns(signals),
        (col("actual_outcome") - _clamped_prob()).alias("error"),
    )
    cross_products = (
        array(*(expr(f"zeroifnull(sum({a} * {b}))") for b in training_data.columns))
        for a in signals
    )
    sums = np.array(training_data.agg(*cross_products).first())
    solution = np.linalg.solve(
        sums[:, :-1] + SIGNAL_PENALTY * np.eye(len(signals)), sums[:, -1]
    )
    weights = dict(zip(signals, solution.tolist()))

    rows = (
        {"term": "signal", "value": name, "weight": weight}
        for name, weight in weights.items()
    )
    model_parts = [frame_from_records(markets.sparkSession, rows)]
    fitted = _with_signals(markets, weights)
    slope = _logistic_slope()
    for term, penalty in GROUP_PENALTIES.items():
        residual = col("actual_outcome") - col("model_prob")
        effect = F.sum(slope * residual) / (F.sum(squared(slope)) + penalty)
        group_weights = fitted.groupBy(col(term).alias("value")).agg(
            effect.alias("weight")
        )
        model_parts.append(materialize(group_weights.withColumn("term", lit(term))))
        fitted = _with_group_effect(fitted, model_parts[-1], term)
    return union_all(model_parts)


def apply_forecast(markets: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``model_prob``, a trained or stored model's probability of yes. Outcomes are not read."""
    forecast = _with_signals(
        markets, dict(_get_term_weights(model, "signal").collect())
    )
    for term in GROUP_PENALTIES:
        forecast = _with_group_effect(forecast, model, term)
    return forecast.withColumn("model_prob", clamp(col("model_prob")))


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the Brier scores of the model and of the market price over the same markets."""
    outcome = col("actual_outcome")
    return forecast.agg(
        count("*").alias("markets"),
        avg(squared(col("model_prob") - outcome)).alias("model_brier_score"),
        avg(squared(col("predicted_prob") - outcome)).alias("market_brier_score"),
    )


def backtest_forecast(
    warehouse: Warehouse, details: DataFrame, training_end: date
) -> DataFrame:
    """Train on the markets that closed before ``training_end`` and forecast the later ones.

    The model and its holdout scores are stored in ``warehouse``.
    """
    output_cols = ["market_ticker", "category", "predicted_prob", "actual_outcome"]
    valid_details = details.dropna(subset=["market_ticker", "close_date"])
    is_training = (col("close_date") < training_end).alias("is_past")
    markets = materialize(
        valid_details.select(*output_cols, *FORECAST_INPUTS, "volume", is_training)
    )
    model = warehouse.table(FORECAST_MODEL).replace(
        train_forecast(markets.filter("is_past"))
    )
    forecast = apply_forecast(markets.filter(~col("is_past")), model).select(
        *output_cols, "model_prob"
    )
    scores = warehouse.table(FORECAST_SCORES).replace(evaluate_forecast(forecast))
    logger.info("forecast of the later markets: %s", scores.first().asDict())
    return forecast


def learned_outcome_forecast(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the model and implied probabilities of yes for markets after the training period."""
    details = read_details(spark, data_dir, *FORECAST_INPUTS)
    return backtest_forecast(Warehouse.scratch(spark), details, training_end)
