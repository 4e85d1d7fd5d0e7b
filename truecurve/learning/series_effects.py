"""Estimate per-series mispricing, controlling for the price levels each series trades at."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from truecurve.functions.scoring import BUCKET_LABELS, exact_error
from truecurve.learning.recalibration import PRIOR_MARKETS
from truecurve.models.marts import read_scores
from truecurve.operators.frames import frame_from_records
from truecurve.session import materialize


def fit_series_effects(scores: DataFrame, penalty: float = PRIOR_MARKETS) -> DataFrame:
    """Fit a ridge regression of ``actual_outcome - predicted_prob`` on series and decile.

    Given the ten decile effects, each series' effect is its shrunken mean residual. Substituting
    that into the normal equations leaves a 10x10 system, whose entries Spark sums over the series.
    Only that system is collected to the driver, where it is solved exactly, without iteration.
    """
    deciles = range(len(BUCKET_LABELS))
    decile_filters = [col("probability_bucket") == label for label in BUCKET_LABELS]
    errors = (F.sum(when(cond, col("error"))).cast("double") for cond in decile_filters)
    series_stats = materialize(
        scores.filter(isnotnull("series_ticker"))
        .withColumn("error", exact_error())
        .groupBy("series_ticker")
        .agg(
            count("*").alias("markets"),
            F.sum("error").cast("double").alias("error"),
            array(*map(count_if, decile_filters)).alias("counts"),
            array(*errors).alias("errors"),
        )
    )
    penalized_count = col("markets") + penalty
    weight = col("count") / penalized_count
    equations = (
        series_stats.select("*", posexplode("counts").alias("decile", "count"))
        .filter(col("count") > 0)
        .groupBy("decile")
        .agg(
            F.sum("count").alias("markets"),
            F.sum(get("errors", col("decile"))).alias("error"),
            F.sum(weight * col("error")).alias("explained"),
            array(*(F.sum(weight * col("counts")[d]) for d in deciles)).alias(
                "overlap"
            ),
        )
        .collect()
    )
    lhs = penalty * np.eye(len(deciles))
    rhs = np.zeros(len(deciles))
    for row in equations:
        lhs[row.decile] -= row.overlap
        lhs[row.decile, row.decile] += row.markets
        rhs[row.decile] = row.error - row.explained
    decile_effects = np.linalg.solve(lhs, rhs).tolist()

    residual = col("error") - sum(col("counts")[d] * decile_effects[d] for d in deciles)
    effects = series_stats.select(
        lit("series").alias("factor"),
        col("series_ticker").alias("factor_value"),
        "markets",
        (col("error") / col("markets")).alias("raw_bias"),
        (residual / penalized_count).alias("effect"),
    )
    if not equations:
        return effects
    bucket_records = (
        {
            "factor": "bucket",
            "factor_value": BUCKET_LABELS[row.decile],
            "markets": row.markets,
            "raw_bias": row.error / row.markets,
            "effect": decile_effects[row.decile],
        }
        for row in equations
    )
    return effects.unionByName(frame_from_records(scores.sparkSession, bucket_records))


def series_bias_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mispricing of each series and decile, shrinking small series towards zero."""
    return fit_series_effects(read_scores(spark, data_dir, "series_ticker"))
