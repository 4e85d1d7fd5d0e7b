"""Evaluate the ticker patterns used as a category fallback, and suggest better categories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from truecurve.functions.categories import TICKER_PATTERNS, rule_category
from truecurve.models.marts import read_categorized, with_category
from truecurve.models.staging import read_staged
from truecurve.operators.frames import frame_from_records
from truecurve.operators.joins import lookup
from truecurve.schemas import EVENTS, MARKETS
from truecurve.session import materialize


def build_confusion_matrix(events: DataFrame) -> DataFrame:
    """Count events by declared category and rule-based category."""
    declared = col("declared_category")
    count = col("event_count")
    pair_counts = (
        events.dropna(subset=["event_ticker", "category"])
        .groupBy(
            col("category").alias("declared_category"),
            rule_category().alias("rule_category"),
        )
        .agg(F.count("*").alias("event_count"))
    )
    return pair_counts.withColumns(
        {
            "agrees": declared == col("rule_category"),
            "share_of_declared": count
            / F.sum(count).over(Window.partitionBy(declared)),
            "share_of_rule": count
            / F.sum(count).over(Window.partitionBy("rule_category")),
        }
    )


def count_pattern_hits(categorized: DataFrame) -> DataFrame:
    """Count each pattern's matches, first matches, fallback uses and event category conflicts."""
    category_map = {
        p: category for category, patterns in TICKER_PATTERNS.items() for p in patterns
    }
    matches = F.filter(
        lit(list(category_map)), lambda pattern: contains("event_ticker", pattern)
    )
    hit_counts = (
        categorized.select(
            "category", "category_source", posexplode(matches).alias("place", "pattern")
        )
        .groupBy(
            "pattern",
            (col("place") == 0).alias("is_first"),
            "category_source",
            "category",
        )
        .count()
    )
    rule_records = (
        {"pattern": p, "rule_category": category}
        for p, category in category_map.items()
    )
    rules = frame_from_records(categorized.sparkSession, rule_records)
    is_first_match = col("is_first")
    is_fallback = col("category_source") == "rule"
    is_mismatch = col("category") != col("rule_category")
    conditions = {
        "matching_markets": lit(True),
        "first_hit_markets": is_first_match,
        "fallback_markets": is_first_match & is_fallback,
        "contradicted_markets": is_first_match & ~is_fallback & is_mismatch,
    }
    return (
        rules.join(hit_counts, "pattern", "left")
        .groupBy("pattern", "rule_category")
        .agg(
            *(
                zeroifnull(F.sum(when(c, col("count")))).alias(n)
                for n, c in conditions.items()
            )
        )
    )


def most_common_categories(events: DataFrame, key: str) -> DataFrame:
    """Return the most common category per ``key``, its count (``votes``) and total (``voters``).

    Null and empty categories are excluded. Ties go to the lexicographically smallest category.
    """
    most_common = F.min(struct((-col("count")).alias("deficit"), "category"))
    return (
        events.filter(col("category") != "")
        .groupBy(key, "category")
        .count()
        .groupBy(key)
        .agg(
            most_common["category"].alias("leading_category"),
            F.max("count").alias("votes"),
            F.sum("count").alias("voters"),
        )
    )


def suggest_categories_from_series(markets: DataFrame, events: DataFrame) -> DataFrame:
    """Suggest the series' most common category for each market that uses the ticker fallback."""
    events = materialize(events.select("event_ticker", "series_ticker", "category"))
    fallback_markets = with_category(markets, events).filter(
        col("category_source") == "rule"
    )
    series_categories = most_common_categories(events, "series_ticker")
    return lookup(fallback_markets, series_categories, ["series_ticker"]).select(
        "market_ticker",
        "series_ticker",
        col("category").alias("rule_category"),
        coalesce("leading_category", "category").alias("proposed_category"),
        zeroifnull("votes").alias("votes"),
        zeroifnull("voters").alias("voters"),
    )


def ticker_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of rule-based categories against declared categories."""
    return build_confusion_matrix(read_staged(spark, data_dir, EVENTS, ["category"]))


def ticker_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches, assignments and errors per pattern to find unused or overly broad ones."""
    return count_pattern_hits(read_categorized(spark, data_dir))


def series_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest series-based categories for markets categorized only by ticker pattern."""
    markets = read_staged(spark, data_dir, MARKETS, ["event_ticker", "series_ticker"])
    events = read_staged(spark, data_dir, EVENTS, ["series_ticker", "category"])
    return suggest_categories_from_series(markets, events)
