"""Quality filtering with risk-controlled cutoffs (Learn then Test, Angelopoulos et al., 2021).

Each rule measures a ratio that is high in low-quality text. A document's ``suspicion`` score is its
highest ratio after normalizing by each rule's nominal limit. The score cutoff is calibrated per
stratum on labelled documents: an exact binomial test certifies the cutoffs with an acceptable false
rejection rate, and the one with the fewest errors is selected. Only built-in Spark functions are
used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    rank,
    regexp_count,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from truecurve.llm.corpus import (
    broadcast_if_small,
    column,
    document_key,
    split_by_keys,
    text_or_empty,
    unique_column_name,
    exclude_documents,
)
from truecurve.llm.expressions import WORD, let, split_words
from truecurve.session import materialize_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Rule name -> (numerator column, denominator column, ratio at which the suspicion score is 1).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "shouting": ("n_capitals", "word_chars", 0.2),
    "exclamations": ("n_exclamations", "n_words", 0.2),
    "stutter": ("n_stutters", "n_words", 0.2),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.5),
    "long_words": ("word_chars", "n_words", 12.0),
}

# Candidate cutoffs form the grid 2 ** (level / 8), fixed before any labels are seen.
_LEVELS_PER_DOUBLING = 8
_LOWEST_LEVEL, _HIGHEST_LEVEL = -16, 48


@dataclass(frozen=True)
class RiskConfig:
    """The maximum ``false_rejection`` rate, guaranteed for all strata at the ``confidence`` level."""

    false_rejection: float = 0.05
    confidence: float = 0.9

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "the risk and the confidence must lie strictly between 0 and 1"
            )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(WINDOW_WORDS))
        )

    def count_repeated(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda x, i: struct(x.alias("window"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sort_array(indexed), find_duplicate_starts), count_covered_words),
        )

    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, WINDOW_WORDS), " ")
    )
    return coalesce(
        when(size(words) > WINDOW_WORDS, let(ngrams, count_repeated)), lit(0)
    )


def text_counts(text: Column) -> Column:
    """Return a one-element array holding a struct of :data:`BASE_COUNTS` and the rule counts."""

    def build_counts(words: Column, lines: Column) -> Column:
        adjacent_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_exclamations": regexp_count(text, lit("!")),
            "n_stutters": size(adjacent_repeats),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return zip_with(array(split_words(text)), array(lines), build_counts)


def _document_stratum_key(stratum: str) -> Column:
    return document_key().withField("stratum", xxhash64(column(stratum)))


def compute_quality_metrics(
    docs: DataFrame, stratum: str = "lang", passthrough_cols: Sequence[Column] = ()
) -> DataFrame:
    """Compute each row's text counts, ``base_failed``, ``worst_rule`` and ``suspicion``."""
    counts = docs.select(
        *passthrough_cols,
        _document_stratum_key(stratum).alias("key"),
        column(stratum).alias("stratum"),
        inline(text_counts(text_or_empty())),
    )
    rule_scores = [
        struct(
            coalesce(try_divide(numerator, col(denominator) * limit), lit(0.0)).alias(
                "suspicion"
            ),
            lit(rule).alias("rule"),
        )
        for rule, (numerator, denominator, limit) in RULES.items()
    ]
    n_words = col("n_words")
    worst = greatest(*rule_scores)
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return counts.withColumns(
        {
            "base_failed": base_failed,
            "worst_rule": worst["rule"],
            "suspicion": worst["suspicion"],
        }
    )


def max_allowed_rejections(strata: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Find the largest k with P(Binomial(``good``, rate) <= k) <= alpha for each stratum ``id``.

    The result is null if no such k exists. The PMF is computed from the ratios of consecutive
    terms and truncated at twelve standard deviations plus forty from the mean. The omitted tail
    mass is far below double precision.
    """
    n, k = col("good"), col("k")
    half_width = 12 * sqrt(n * rate * (1 - rate)) + 40
    low = greatest(floor(n * rate - half_width), lit(0))
    high = least(ceil(n * rate + half_width), n)
    stratum_window = Window.partitionBy("id")
    cumulative_window = stratum_window.orderBy("k").rowsBetween(
        Window.unboundedPreceding, 0
    )
    log_ratio = when(k > low, log((n - k + 1) / k * (rate / (1 - rate)))).otherwise(0.0)
    return (
        strata.withColumn("k", explode(sequence(low, high)))
        .withColumn("log_mass", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(stratum_window))
        )
        .withColumn(
            "p_value",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(stratum_window),
        )
        .groupBy("id")
        .agg(F.max(when(col("p_value") <= alpha, k)).alias("tolerated"))
    )


def _count_holdout_by_level(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Count good and bad labelled documents by stratum and the lowest cutoff level they pass."""
    doc_labels = labels.groupBy(col("doc_id").alias("labelled")).agg(
        (F.max("quality") > 0).alias("is_good")
    )
    level = greatest(ceil(_LEVELS_PER_DOUBLING * log2("suspicion")), lit(_LOWEST_LEVEL))
    return (
        metrics.filter(~col("base_failed"))
        .select("key", least(level, lit(_HIGHEST_LEVEL + 1)).alias("level"))
        .distinct()
        .join(doc_labels, col("key.id") == col("labelled"))
        .groupBy(col("key.stratum").alias("id"), "level")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Select a certified ``cutoff`` per stratum ``id``, if any rejects more bad documents than good.

    The significance level is split equally across strata (Bonferroni). Within a stratum, rejections
    are monotonic in the cutoff, so fixed-sequence testing needs no further correction. The guarantee
    holds simultaneously for all certified cutoffs, so any may be chosen. Ties for the best are
    resolved by averaging their levels.
    """
    holdout = materialize_table(_count_holdout_by_level(metrics, labels))
    strata = (
        holdout.groupBy("id").agg(F.sum("good").alias("good")).filter(col("good") > 0)
    )
    alpha = (1 - risk.confidence) / max(1, strata.count())
    levels = explode(sequence(lit(_LOWEST_LEVEL), lit(_HIGHEST_LEVEL + 1)))
    descending_window = Window.partitionBy("id").orderBy(desc("level"))
    higher_levels = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    good_rejected, bad_rejected = (
        coalesce(F.sum(label).over(higher_levels), lit(0)) for label in ("good", "bad")
    )
    rank_window = Window.partitionBy("id").orderBy(col("lost") - col("caught"), "lost")
    return (
        max_allowed_rejections(strata, risk.false_rejection, alpha)
        .withColumn("level", levels)
        .join(holdout, ["id", "level"], "left")
        .withColumns({"lost": good_rejected, "caught": bad_rejected})
        .filter((col("lost") <= col("tolerated")) & (col("caught") > col("lost")))
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") == 1)
        .groupBy("id")
        .agg(F.pow(2.0, ceil(avg("level")) / _LEVELS_PER_DOUBLING).alias("cutoff"))
    )


def _materialize_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: RiskConfig
) -> DataFrame:
    return broadcast_if_small(
        materialize_table(calibrate_cutoffs(metrics, labels, risk))
    )


def _apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    passes_cutoff = coalesce(col("suspicion") <= col("cutoff"), lit(True))
    with_cutoffs = metrics.join(cutoffs, col("key.stratum") == col("id"), "left")
    return with_cutoffs.withColumn("kept", ~col("base_failed") & passes_cutoff)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return each row's :data:`BASE_COUNTS`, ``base_failed``, ``kept`` and diagnostic columns.

    The base rules reject texts with too few words or too many repeated n-grams. The risk guarantee
    applies to documents that pass them, provided ``labels`` (``doc_id``, ``quality`` 0 or 1) is a
    random sample. If a stratum has too few labels to certify a cutoff, only the base rules apply.

    Null or empty texts have no words and fail; long texts are not truncated. Null is treated as its
    own stratum. Null labels and ids never match, and conflicting labels resolve to good. Duplicate
    rows count once in the holdout but each get a result. A score equal to the cutoff passes.
    Other columns are ignored, and either table may be empty.
    """
    diagnostic_cols = ["stratum", "worst_rule", "suspicion", "cutoff"]
    metrics = materialize_table(compute_quality_metrics(docs, stratum))
    return _apply_cutoffs(metrics, _materialize_cutoffs(metrics, labels, risk)).select(
        col("key.id").alias("doc_id"),
        *BASE_COUNTS,
        "base_failed",
        "kept",
        *diagnostic_cols,
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns unchanged.

    The cutoffs depend only on the labelled documents, so those are scored first. The rest are
    scored and filtered during the scan, with no shuffle regardless of how many are rejected.
    """
    key = unique_column_name(docs, "key")
    id_as_key = col("doc_id").cast("long").alias(key)
    splits = split_by_keys(docs.select("*", id_as_key), labels.select(id_as_key), key)
    holdout, unlabelled = (split.drop(key) for split in splits)

    metrics = materialize_table(compute_quality_metrics(holdout, stratum))
    cutoffs = _materialize_cutoffs(metrics, labels, risk)
    rejected_keys = (
        _apply_cutoffs(metrics, cutoffs)
        .filter("NOT kept")
        .select(col("key").alias(key))
    )
    keyed_holdout = holdout.withColumn(key, _document_stratum_key(stratum))
    accepted_holdout = exclude_documents(
        keyed_holdout, materialize_table(rejected_keys.distinct()), key
    ).drop(key)

    row_struct = struct(*map(column, docs.columns)).alias("row")
    scored_unlabelled = _apply_cutoffs(
        compute_quality_metrics(unlabelled, stratum, [row_struct]), cutoffs
    )
    return scored_unlabelled.filter("kept").select("row.*").union(accepted_holdout)
