"""Deterministic sampling: results depend only on the seed and the data, not on partitioning."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from truecurve.models.marts import read_details
from truecurve.operators.joins import lookup
from truecurve.operators.versions import top_n_per_key
from truecurve.session import materialize

SEED = 7
REPLICATES = 1000
SAMPLES_PER_STRATUM = 20


def bootstrap_means(
    details: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Compute each category's mean Brier score with a 95% Poisson bootstrap confidence interval.

    Each market has a Poisson(1) weight per resample, so n markets with the same score have a
    combined Poisson(n) weight. Weights are sampled per distinct score, so the cost is independent
    of the market count. Work is partitioned by category and ten-cent bucket of absolute error.
    """
    output_schema = "category string, replicate int, drawn bigint, total double"

    def resample(scores: pd.DataFrame) -> pd.DataFrame:
        scores = scores.sort_values("brier_score")
        rng = np.random.default_rng(int(scores["stream"].iloc[0]) % 2**64)
        counts = scores["count"].to_numpy()
        values = scores["brier_score"].to_numpy()
        sample_sizes = np.zeros(replicates, dtype=np.int64)
        score_sums = np.zeros(replicates)
        for chunk in np.array_split(np.arange(len(scores)), len(scores) // 1000 + 1):
            weights = rng.poisson(counts[chunk], size=(replicates, len(chunk)))
            sample_sizes += weights.sum(axis=1)
            score_sums += (weights * values[chunk]).sum(axis=1)
        # Replicate -1 is the original sample.
        return pd.DataFrame(
            {
                "category": scores["category"].iloc[0],
                "replicate": np.arange(-1, replicates, dtype=np.int32),
                "drawn": np.append(counts.sum(), sample_sizes),
                "total": np.append((counts * values).sum(), score_sums),
            }
        )

    group_seed = xxhash64(lit(seed), "category", floor(sqrt("brier_score") * 10))
    replicate_means = (
        details.groupBy("category", "brier_score")
        .count()
        .withColumn("stream", group_seed)
        .groupBy("category", "stream")
        .applyInPandas(resample, output_schema)
        .groupBy("category", "replicate")
        # Sum as decimals so the result does not depend on row order.
        .agg(
            F.sum("drawn").alias("drawn"),
            F.sum(col("total").cast("decimal(38,18)")).alias("total"),
        )
        .withColumn("mean", try_divide(col("total").cast("double"), "drawn"))
    )
    is_original = col("replicate") < 0
    bounds = percentile(when(~is_original, col("mean")), [0.025, 0.975])
    return replicate_means.groupBy("category").agg(
        F.max(when(is_original, col("drawn"))).alias("markets"),
        F.max(when(is_original, col("mean"))).alias("avg_brier_score"),
        bounds[0].alias("brier_low"),
        bounds[1].alias("brier_high"),
    )


def sample_strata(
    details: DataFrame, sample_size: int = SAMPLES_PER_STRATUM, seed: int = SEED
) -> DataFrame:
    """Sample markets uniformly per category and decile, weighted to represent the full mart.

    Keeps the markets with the smallest hashes, so each task can prune its rows before the shuffle.
    """
    stratum_keys = ["category", "probability_bucket"]
    output_columns = ["market_ticker", "predicted_prob", "actual_outcome"]
    markets = materialize(details.select(*stratum_keys, *output_columns))
    stratum_sizes = markets.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_markets")
    )
    hash_order = [xxhash64(lit(seed), "market_ticker"), col("market_ticker")]
    sampled = top_n_per_key(markets, stratum_keys, hash_order, sample_size, "draw_no")
    weight = col("stratum_markets") / least("stratum_markets", lit(sample_size))
    return lookup(sampled, stratum_sizes, stratum_keys).select(
        *stratum_keys,
        "draw_no",
        "stratum_markets",
        weight.alias("sample_weight"),
        *output_columns
    )


def bootstrap_brier_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for comparing Brier scores across categories."""
    return bootstrap_means(read_details(spark, data_dir))


def stratified_market_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 markets per category and decile for review and lightweight dashboards."""
    return sample_strata(read_details(spark, data_dir))
