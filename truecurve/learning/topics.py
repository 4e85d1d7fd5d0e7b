"""Topic clustering for markets in the Other category.

A single title carries little signal ("What happens in ...?"), so markets are grouped by ticker
stem. Each stem is represented by a TF-IDF vector of the words in its titles, and similar stems are
clustered into topics. The number of topics is determined by the data. Each topic is a candidate
category, with its stems as the ticker patterns.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
)

from truecurve.analytics.ticker_rules import most_common_categories
from truecurve.functions.categories import OTHER
from truecurve.functions.scoring import squared
from truecurve.functions.words import ticker_stem, distinct_words
from truecurve.models.marts import with_category
from truecurve.models.staging import read_staged
from truecurve.operators.frames import empty_frame, union_all
from truecurve.operators.joins import lookup, null_safe_semi_join, null_safe_anti_join
from truecurve.operators.versions import top_n_per_key, latest_per_key
from truecurve.schemas import EVENTS, MARKETS
from truecurve.session import materialize, materialize_table
from truecurve.sources.warehouse import Warehouse

MARKET_TOPICS = "market_topics"
WORDS_PER_TOPIC = 5
MIN_SIMILARITY = 0.5


def _word_weights(markets: DataFrame) -> DataFrame:
    """Compute L2-normalized TF-IDF weights per ``pattern``; ``stems`` is the document frequency."""
    words = markets.select("pattern", explode(distinct_words("title")).alias("word"))
    term_freqs = materialize_table(words.groupBy("pattern", "word").count())
    stem_count = term_freqs.agg(count_distinct("pattern")).scalar()
    doc_freqs = term_freqs.groupBy("word").agg(count("*").alias("stems"))
    tf_idf = col("count") * log((stem_count + 1) / col("stems"))
    scores = lookup(term_freqs, doc_freqs, ["word"]).withColumn("score", tf_idf)
    norms = scores.groupBy("pattern").agg(
        sqrt(F.sum(squared(col("score")))).alias("length")
    )
    weight = (col("score") / col("length")).alias("weight")
    return lookup(scores, norms, ["pattern"]).select("pattern", "word", "stems", weight)


def _prefix_filter_words(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Drop each stem's most common words while their combined norm is below ``min_similarity``.

    Any two similar stems are guaranteed to share at least one of the remaining (prefix) words.
    """
    doc_freq_window = Window.partitionBy("pattern").orderBy(desc("stems"))
    prefix_freqs = (
        weights.groupBy("pattern", "stems")
        .agg(F.sum(squared(col("weight"))).alias("mass"))
        .withColumn("length", sqrt(F.sum("mass").over(doc_freq_window)))
        .filter(F.round("length", 9) >= min_similarity)
    )
    return null_safe_semi_join(weights, prefix_freqs, ["pattern", "stems"]).select(
        "word", "pattern", "markets"
    )


def _filter_similar_pairs(
    pairs: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep ``(pattern, topic)`` pairs whose full cosine similarity reaches ``min_similarity``."""
    topic_weights = weights.selectExpr(
        "pattern AS topic", "word", "weight AS their_weight"
    )
    pattern_weights = pairs.join(weights.select("pattern", "word", "weight"), "pattern")
    return (
        lookup(pattern_weights, topic_weights, ["topic", "word"], "inner")
        .groupBy(*pairs.columns)
        .agg(F.round(F.sum(col("weight") * col("their_weight")), 9).alias("cosine"))
        .filter(col("cosine") >= min_similarity)
    )


def _match_to_larger_stems(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Match each ``pattern`` to a larger, similar stem (``topic``), omitting unmatched patterns.

    The largest stems with a given prefix word are its leaders, and smaller stems are compared with
    them. Each pass removes the matched stems and picks a larger set of leaders from the rest, until
    no word is shared. This compares a stem with candidate topics rather than with all their stems.
    """
    pending = materialize_table(_prefix_filter_words(weights, min_similarity))
    results = [empty_frame(weights.sparkSession, "pattern string, topic string")]
    leaders_per_word = 4
    while not pending.isEmpty():
        largest_first = [desc("markets"), desc("pattern")]
        leaders = top_n_per_key(
            pending, ["word"], largest_first, leaders_per_word, "place"
        )
        candidates = leaders.selectExpr(
            "word", "pattern AS topic", "markets AS topic_markets"
        )
        pairs = (
            pending.join(candidates, "word")
            .filter("(markets, pattern) < (topic_markets, topic)")
            .select("pattern", "topic", "topic_markets")
            .distinct()
        )
        similar = _filter_similar_pairs(pairs, weights, min_similarity)
        matched = materialize_table(
            latest_per_key(similar, ["pattern"], ["topic_markets", "topic"])
        )
        unmatched = null_safe_anti_join(pending, matched, ["pattern"])
        pending = materialize_table(
            null_safe_anti_join(unmatched, leaders, ["word", "pattern"])
        )
        results.append(matched.select("pattern", "topic"))
        leaders_per_word *= 4
    return union_all(results)


def _cluster_stems(
    stems: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Assign each stem a ``topic``, named after the largest stem in its cluster."""
    parents = _match_to_larger_stems(weights, min_similarity)
    while True:
        grandparents = parents.selectExpr("pattern AS topic", "topic AS onward")
        with_grandparent = lookup(parents, grandparents, ["topic"])
        if with_grandparent.filter(isnotnull("onward")).isEmpty():
            topic = coalesce("topic", "pattern").alias("topic")
            return lookup(stems, parents, ["pattern"]).select(
                "pattern", "markets", topic
            )
        next_parent = coalesce("onward", "topic").alias("topic")
        parents = materialize_table(with_grandparent.select("pattern", next_parent))


def _top_topic_words(weights: DataFrame) -> DataFrame:
    """Return each topic's highest-weighted words as a comma-separated string."""
    score = F.round(F.sum(col("weight") * col("markets")), 6)
    scores = weights.groupBy("topic", "word").agg(score.alias("say"))
    top = top_n_per_key(
        scores, ["topic"], [desc("say"), col("word")], WORDS_PER_TOPIC, "place"
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top.groupBy("topic").agg(array_join(sorted_words, ", ").alias("topic_words"))


def find_topics(
    warehouse: Warehouse,
    markets: DataFrame,
    events: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per topic and ticker pattern, and store each market's topic in ``warehouse``.

    A stem's word weights use all its markets, including those outside Other. ``suggested_category``
    is the most common category among events with that pattern, excluding Other. If it is set, a new
    ticker rule is enough; if it is null, the topic may need its own category.
    """
    events = materialize(events.select("event_ticker", "category"))
    pattern = coalesce(
        ticker_stem("event_ticker"), ticker_stem("market_ticker"), lit("")
    )
    categorized = with_category(markets, events).withColumn("pattern", pattern)
    markets = materialize_table(
        categorized.select("market_ticker", "title", "category", "pattern")
    )
    other_markets = markets.filter(col("category") == OTHER).select(
        "market_ticker", "pattern"
    )
    stems = other_markets.groupBy("pattern").agg(count("*").alias("markets"))
    weights = materialize_table(
        lookup(_word_weights(markets), stems, ["pattern"], "inner")
    )
    clusters = materialize_table(_cluster_stems(stems, weights, min_similarity))
    topic_map = clusters.select("pattern", "topic")
    warehouse.table(MARKET_TOPICS).replace(
        lookup(other_markets, topic_map, ["pattern"])
    )

    labeled = lookup(
        clusters, _top_topic_words(lookup(weights, topic_map, ["pattern"])), ["topic"]
    )
    categorized_events = events.filter(col("category") != OTHER)
    event_patterns = categorized_events.withColumn(
        "pattern", ticker_stem("event_ticker")
    )
    return lookup(
        labeled, most_common_categories(event_patterns, "pattern"), ["pattern"]
    ).select(
        "topic",
        coalesce("topic_words", lit("")).alias("topic_words"),
        "pattern",
        "markets",
        col("leading_category").alias("suggested_category"),
        (col("votes") / col("voters")).alias("suggestion_support"),
    )


def other_category_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics among markets in Other, with their ticker patterns and suggested categories."""
    markets = read_staged(spark, data_dir, MARKETS, ["event_ticker", "title"])
    events = read_staged(spark, data_dir, EVENTS, ["category"])
    return find_topics(Warehouse.scratch(spark), markets, events)
