"""Forecast accuracy: Brier decomposition, confidence intervals, bias tests and discrimination.

All metrics are derived from the per-market mart, either stored or freshly computed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from truecurve.functions.scoring import (
    clamp,
    exact_error,
    is_uncertain,
    standalone_market_key,
    squared,
)
from truecurve.functions.totals import mean_per_market
from truecurve.models.marts import bucket_totals, read_details
from truecurve.operators.ordered import OrderedGroups, total_before

Z_95 = 1.96
LOG_LOSS_MARGIN = 0.001


def aggregate_by_price(details: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``markets`` and ``yes_markets`` by ``keys`` and ``predicted_prob``.

    Scores depend only on price and outcome, so this small aggregate is enough for many reports.
    """
    return details.groupBy(*keys, "predicted_prob").agg(
        count("*").alias("markets"),
        count_if(col("actual_outcome") == 1).alias("yes_markets"),
    )


def decompose_brier(details: DataFrame) -> DataFrame:
    """Compute each category's Brier skill score and Murphy decomposition over the deciles."""
    window = Window.partitionBy("category")
    total = F.sum("markets").over(window)
    buckets = bucket_totals(details).withColumns(
        {
            "weight": col("markets") / total,
            "base_rate": F.sum("yes_markets").over(window) / total,
        }
    )
    weight = col("weight")
    yes_rate = mean_per_market("yes_markets")
    abs_error = F.abs(col("prob_total") - col("yes_markets")).cast("double") / col(
        "markets"
    )
    brier = F.sum("brier_total").cast("double") / F.sum("markets")
    uncertainty = F.max("base_rate") * (1 - F.max("base_rate"))
    resolution = F.sum(weight * squared(yes_rate - col("base_rate")))
    return buckets.groupBy("category").agg(
        F.sum("markets").alias("markets"),
        brier.alias("brier"),
        F.sum(weight * squared(abs_error)).alias("reliability"),
        # Cap at uncertainty: the two are equal when every decile is all yes or all no, and
        # rounding error could push resolution higher.
        least(resolution, uncertainty).alias("resolution"),
        uncertainty.alias("uncertainty"),
        (1 - try_divide(brier, uncertainty)).alias("skill_score"),
        F.sum(weight * abs_error).alias("expected_calibration_error"),
        F.max(abs_error).alias("max_calibration_error"),
    )


def wilson_intervals(details: DataFrame, z: float = Z_95) -> DataFrame:
    """Compute the Wilson interval of each decile's yes rate and flag mean prices outside it."""
    n = col("markets").cast("double")
    k = col("yes_markets").cast("double")
    centre = k + z**2 / 2
    margin = z * sqrt(k * (n - k) / n + z**2 / 4)
    price = col("avg_predicted_prob")
    pricing_status = (
        when(price > col("rate_high"), "overpriced")
        .when(price < col("rate_low"), "underpriced")
        .otherwise("consistent")
    )
    intervals = bucket_totals(details).select(
        "category",
        "probability_bucket",
        "markets",
        "yes_markets",
        mean_per_market("prob_total").alias("avg_predicted_prob"),
        when(k == 0, 0.0).otherwise((centre - margin) / (n + z**2)).alias("rate_low"),
        when(k == n, 1.0).otherwise((centre + margin) / (n + z**2)).alias("rate_high"),
    )
    return intervals.withColumn("verdict", pricing_status)


def measure_bias(details: DataFrame) -> DataFrame:
    """Compute each category's bias, event-clustered standard error and Spiegelhalter's z.

    The standard error needs each cluster's squared residual, ``(error - size * bias) ** 2``, but
    the bias is known only after aggregation. For clusters of equal size, the mean squared residual
    is their variance plus the squared mean residual, so grouping by size allows a single pass.
    n markets produce fewer than sqrt(2n) distinct cluster sizes.
    """
    p = col("predicted_prob")
    z_weight = 1 - 2 * p
    clusters = (
        details.filter(is_uncertain())
        .groupBy("category", "event_ticker", standalone_market_key())
        .agg(
            count("*").alias("size"),
            F.sum(exact_error()).alias("error"),
            F.sum((col("actual_outcome") - p) * z_weight).alias("z_total"),
            F.sum(squared(z_weight) * p * (1 - p)).alias("z_variance"),
        )
    )
    stats_by_size = clusters.groupBy("category", "size").agg(
        count("*").alias("clusters"),
        (count("*") * col("size")).alias("markets"),
        var_pop("error").alias("spread"),
        *(F.sum(name).alias(name) for name in ("error", "z_total", "z_variance")),
    )
    window = Window.partitionBy("category")
    bias = F.sum("error").over(window).cast("double") / F.sum("markets").over(window)
    residual = col("error").cast("double") / col("clusters") - col("size") * col("bias")
    rss = F.sum(col("clusters") * (col("spread") + squared(residual)))
    n = F.sum("markets")
    n_clusters = F.sum("clusters")
    return (
        stats_by_size.withColumn("bias", bias)
        .groupBy("category")
        .agg(
            n.alias("markets"),
            n_clusters.alias("clusters"),
            F.max("bias").alias("bias"),
            (sqrt(try_divide(n_clusters, n_clusters - 1) * rss) / n).alias(
                "bias_std_error"
            ),
            try_divide(F.sum("z_total"), sqrt(F.sum("z_variance"))).alias(
                "spiegelhalter_z"
            ),
        )
    )


def measure_discrimination(details: DataFrame) -> DataFrame:
    """Compute AUC, log loss and hit rate per category, plus an overall row with a null category.

    The AUC is exact: for each price level, it counts the "no" outcomes at lower prices.
    """
    with_overall = explode(array("category", lit(None)))
    price_levels = aggregate_by_price(
        details.withColumn("category", with_overall), "category"
    )
    p = col("predicted_prob")
    yes = col("yes_markets")
    no = col("markets") - yes
    ordered = OrderedGroups.of(price_levels, ["category"], ["predicted_prob"])
    concordant_pairs = F.sum(yes * (col("no_below") + no / 2))
    clipped_p = clamp(p, LOG_LOSS_MARGIN, 1 - LOG_LOSS_MARGIN)
    hits = when(p > 0.5, yes).when(p < 0.5, no).otherwise(col("markets") / 2)
    return ordered.looking(no_below=total_before(no)).summarize(
        markets=F.sum("markets"),
        auc=try_divide(concordant_pairs, F.sum(yes).cast("double") * F.sum(no)),
        log_loss=-F.sum(yes * log(clipped_p) + no * log(1 - clipped_p))
        / F.sum("markets"),
        hit_rate=F.sum(hits) / F.sum("markets"),
    )


def brier_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's Brier score into reliability, resolution and uncertainty."""
    return decompose_brier(read_details(spark, data_dir))


def bucket_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration curve with 95% confidence intervals, flagging mispriced deciles."""
    return wilson_intervals(read_details(spark, data_dir))


def calibration_bias_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each category for significant miscalibration, allowing for within-event correlation."""
    return measure_bias(read_details(spark, data_dir))


def forecast_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well prices separate yes from no outcomes, as distinct from calibration."""
    return measure_discrimination(read_details(spark, data_dir))
