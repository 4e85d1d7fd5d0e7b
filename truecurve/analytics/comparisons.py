"""Category comparisons adjusted for price mix and event size.

The marts' unweighted means favour categories with easily predicted outcomes and are dominated by
the events with the most markets. Each report controls for one of these effects.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from truecurve.functions.scoring import SCORE_COLUMNS, standalone_market_key, score_sums
from truecurve.functions.totals import mean_per_market, merged_totals
from truecurve.models.marts import bucket_totals, read_details
from truecurve.operators.joins import lookup
from truecurve.session import materialize


def weigh_events_equally(details: DataFrame) -> DataFrame:
    """Compute the calibration curve with market weights that sum to one per event.

    ``events`` counts the events with a market in the decile; ``event_weight`` sums their weights
    in that decile. Markets are pre-aggregated by event and decile, so even the largest event has
    at most ten rows in its window partition.
    """
    event_keys = ["category", "event_ticker", "lone_market"]
    event_buckets = (
        details.withColumn("lone_market", standalone_market_key())
        .groupBy(*event_keys, "probability_bucket")
        .agg(*score_sums())
        .withColumn(
            "event_markets", F.sum("markets").over(Window.partitionBy(*event_keys))
        )
    )

    def weighted_sum(column: str) -> Column:
        return F.sum(col(column) / col("event_markets"))

    curve = event_buckets.groupBy("category", "probability_bucket").agg(
        F.sum("markets").alias("markets"),
        count("*").alias("events"),
        weighted_sum("markets").alias("event_weight"),
        *(
            (weighted_sum(score) / weighted_sum("markets")).alias(f"avg_{score}")
            for score in SCORE_COLUMNS
        ),
    )
    error = col("avg_actual_outcome") - col("avg_predicted_prob")
    return curve.withColumn("calibration_error", error)


def adjust_for_price_mix(details: DataFrame) -> DataFrame:
    """Compare each category's Brier score with an all-market baseline for the same decile mix.

    A negative ``excess_brier_score`` means that the category outperforms that baseline.
    """
    buckets = materialize(bucket_totals(details))
    baseline = (
        buckets.groupBy("probability_bucket")
        .agg(*merged_totals())
        .select(
            "probability_bucket", mean_per_market("brier_total").alias("usual_score")
        )
    )
    actual = F.sum("brier_total").cast("double") / F.sum("markets")
    expected = F.sum(col("markets") * col("usual_score")) / F.sum("markets")
    return (
        lookup(buckets, baseline, ["probability_bucket"])
        .groupBy("category")
        .agg(
            F.sum("markets").alias("markets"),
            actual.alias("avg_brier_score"),
            expected.alias("expected_brier_score"),
            (actual - expected).alias("excess_brier_score"),
        )
    )


def event_weighted_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration curve with events weighted equally, regardless of market count."""
    return weigh_events_equally(read_details(spark, data_dir))


def mix_adjusted_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust category scores for price mix to separate forecast skill from question difficulty."""
    return adjust_for_price_mix(read_details(spark, data_dir))
