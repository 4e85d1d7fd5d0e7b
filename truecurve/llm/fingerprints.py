"""Document fingerprinting with improved consistent weighted sampling (Ioffe, 2010).

A text is a bag of lowercased words, weighted by term frequency. For every sample, four uniform
variates are derived from each word's hash. They give the method's two Gamma(2, 1) variates
r = -log(u1 u2) and c = -log(u3 u4), and b = -log(u1) / r, which is uniform and independent of both.
The word's score is

    c / exp(r (step - b + 1))  =  c u2 (u1 u2)^step,  where  step = floor(log(weight) / r + b).

The sample is the lowest-scoring word together with its step. Two texts have the same sample with
a probability equal to their generalised Jaccard similarity: the sum of the minimum weights over the
sum of the maximum weights. Everything is computed with built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from truecurve.llm.corpus import document_key, text_or_empty
from truecurve.llm.expressions import let, split_words
from truecurve.llm.ranges import to_sortable_hex

SAMPLES = 64

# A score and its sample hash are packed into one long, so that a plain min acts as an argmin.
_SAMPLE_DIGITS = 7
_SAMPLE_BITS = 4 * _SAMPLE_DIGITS
_BID_SCALE, _HIGHEST_BID = 2.0**28, 2.0**6

# The minimum score is exponentially distributed, with the text's total weight as its rate. Words
# whose score provably exceeds this multiple of the mean are pruned before computing logarithms.
# This changes fewer than one sample in e**9, and the same ones for identical texts.
_HOPELESS = 9.0


def _weighted_terms(text: Column) -> Column:
    """Return a struct per distinct word with its hash, its count and the total word count."""

    def count_runs(terms: Column) -> Column:
        def get_run_end(term: Column, index: Column) -> Column:
            return when(~term.eqNullSafe(get(terms, index + 1)), index + 1)

        def compute_weights(run_ends: Column) -> Column:
            def build_entry(end: Column, index: Column) -> Column:
                weight = end - coalesce(get(run_ends, index - 1), lit(0))
                return struct(
                    terms[end - 1].alias("term"),
                    weight.alias("weight"),
                    size(terms).alias("total"),
                )

            return transform(run_ends, build_entry)

        return let(array_compact(transform(terms, get_run_end)), compute_weights)

    hashes = transform(split_words(lower(text)), lambda word: xxhash64(word))
    return let(sort_array(hashes), count_runs)


def _uniform_pair(bits: Column) -> tuple[Column, Column]:
    """Derive two independent uniform variates in (0, 1) from the halves of a 64-bit hash."""
    halves = shiftrightunsigned(bits, 32), bits.bitwiseAND(lit((1 << 32) - 1))
    return tuple((half.cast("double") + 0.5) * 2.0**-32 for half in halves)


def fingerprint_texts(
    texts: DataFrame, keys: list[str], samples: int = SAMPLES
) -> DataFrame:
    """Return the ``fingerprint`` of each ``text``, along with the ``keys`` that identify its row.

    Scores stream from the scan into a partial min aggregation. If the rows are partitioned by one
    of the keys, there is no shuffle; otherwise only the minima are shuffled.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    seed = xxhash64("term", "sample")
    u1, u2 = _uniform_pair(seed)
    u3, u4 = _uniform_pair(xxhash64(seed))
    terms = texts.select(*keys, posexplode_outer(_weighted_terms(col("text")))).select(
        *keys,
        # A text without words gets a single sentinel term that no other text has.
        *(
            coalesce(f"col.{name}", lit(1)).alias(name)
            for name in ("term", "weight", "total")
        ),
        # Never prune the first term, so that every sample has at least one candidate.
        when(col("pos") > 0, _HOPELESS / col("col.total"))
        .otherwise(1.0)
        .alias("reach"),
    )
    weight, decay = col("weight"), u1 * u2
    is_step_zero = u2 * weight < 1
    score_lower_bound = (1 - u3 * u4) * when(is_step_zero, u2).otherwise(decay / weight)
    step = when(is_step_zero, 0).otherwise(floor(log(u2 * weight) / -log(decay)) + 1)
    score = -log(u3 * u4) * u2 * F.pow(decay, "step")
    sample_mask = lit((1 << _SAMPLE_BITS) - 1)
    rounded = floor(least(score * col("total"), lit(_HIGHEST_BID)) * _BID_SCALE)
    packed = shiftleft(rounded, _SAMPLE_BITS) + xxhash64("term", "step").bitwiseAND(
        sample_mask
    )
    min_hashes = (
        terms.withColumn("sample", explode(sequence(lit(1), lit(samples))))
        .filter(score_lower_bound < col("reach"))
        .withColumn("step", step)
        .groupBy(*keys, "sample")
        .agg(F.min(packed).bitwiseAND(sample_mask).alias("winner"))
    )
    indexed_hash = shiftleft(col("sample").cast("long"), _SAMPLE_BITS) + col("winner")
    digits = transform(
        sort_array(collect_list(indexed_hash)),
        lambda value: to_sortable_hex(value.bitwiseAND(sample_mask), _SAMPLE_DIGITS),
    )
    return min_hashes.groupBy(*keys).agg(
        lower(array_join(digits, "")).alias("fingerprint")
    )


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate similarity as the fraction of matching samples in two fingerprints."""
    sample_pattern = lit("." * _SAMPLE_DIGITS)
    left, right = (
        regexp_extract_all(digits, sample_pattern, 0) for digits in (first, second)
    )
    matches = array_remove(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
    return size(matches) * _SAMPLE_DIGITS / length(first)


def fingerprint(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint`` (``samples`` groups of seven hex digits).

    The fingerprint depends only on the full text. Null, empty and blank texts share a fingerprint
    that matches no other. Duplicate rows and rows with a null id each produce an output row. Other
    columns are ignored, and empty input gives empty output.
    """
    # The row id only distinguishes duplicate rows, so its nondeterminism does not matter.
    texts = docs.select(
        document_key().alias("key"),
        monotonically_increasing_id().alias("row"),
        text_or_empty().alias("text"),
    )
    fingerprints = fingerprint_texts(texts.repartition("key"), ["key", "row"], samples)
    return fingerprints.select(col("key.id").alias("doc_id"), "fingerprint")
