"""Event category classifier trained on titles and tickers, a better fallback than fixed patterns.

The model is multinomial naive Bayes, fitted from token counts. It is stored as a table with one row
of log-likelihoods per token, so neither training nor prediction limits the vocabulary size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    regexp_extract_all,
    to_date,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from truecurve.functions.categories import OTHER, rule_category
from truecurve.functions.words import ticker_stem, distinct_words
from truecurve.models.staging import read_staged
from truecurve.operators.joins import lookup
from truecurve.schemas import EVENT_CATEGORIES, EVENTS
from truecurve.session import materialize
from truecurve.sources.warehouse import Warehouse

TRAINING_END = date(2025, 7, 1)
CATEGORY_MODEL = "category_model"
CATEGORY_INPUTS = ("series_ticker", "title", "sub_title")

SMOOTHING = 0.1

# A token added to every event; its row in the model holds the log-priors.
_PRIOR_TOKEN = "*"
_LABELS = range(len(EVENT_CATEGORIES))


def _tokens() -> Column:
    """Return an event's distinct tokens: words, series, ticker stem and the stem's 4-grams."""
    stem = ticker_stem("event_ticker")
    tokens = concat(
        array(
            lit(_PRIOR_TOKEN),
            concat(lit("series:"), "series_ticker"),
            concat(lit("stem:"), stem),
        ),
        regexp_extract_all(stem, lit("(?=(.{4}))"), 1),
        distinct_words(concat_ws(" ", "title", "sub_title")),
    )
    return array_distinct(array_compact(tokens))


def is_labelled() -> Column:
    """Check whether an event's category is in ``EVENT_CATEGORIES``."""
    return coalesce(col("category").isin(*EVENT_CATEGORIES), lit(False))


def train_categories(events: DataFrame) -> DataFrame:
    """Fit the model to the labelled ``events``, returning one score per category for each token.

    A category without training rows has null scores and is never predicted.
    """
    category_counts = (
        count_if(col("category") == category) for category in EVENT_CATEGORIES
    )
    token_counts = materialize(
        events.filter(is_labelled())
        .select("category", explode(_tokens()).alias("token"))
        .groupBy("token")
        .agg(array(*category_counts).alias("counts"))
    )
    is_prior = col("token") == _PRIOR_TOKEN
    totals = token_counts.filter(~is_prior).agg(
        F.count("*"), *(F.sum(col("counts")[i]) for i in _LABELS)
    )
    vocab_size, *tokens_per_label = totals.first()

    def compute_log_score(label: int) -> Column:
        if not tokens_per_label[label]:
            return lit(None).cast("double")
        count = col("counts")[label]
        denominator = tokens_per_label[label] + SMOOTHING * vocab_size
        return log(when(is_prior, count).otherwise((count + SMOOTHING) / denominator))

    return token_counts.select(
        "token", array(*map(compute_log_score, _LABELS)).alias("scores")
    )


def predict_categories(
    events: DataFrame, model: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Return each event's ``predicted_category`` and its posterior, with ``passthrough_cols``.

    Out-of-vocabulary tokens are ignored. An empty model predicts Other.
    """
    tokens = events.select(
        "event_ticker", *passthrough_cols, explode(_tokens()).alias("token")
    )
    label_scores = (F.sum(col("scores")[label]) for label in _LABELS)
    max_score = array_max("scores")
    top_category = try_element_at(
        lit(list(EVENT_CATEGORIES)), array_position("scores", max_score).cast("int")
    )
    normalizer = aggregate(
        array_compact("scores"),
        lit(0.0),
        lambda acc, score: acc + exp(score - max_score),
    )
    return (
        lookup(tokens, model, ["token"])
        .groupBy("event_ticker", *passthrough_cols)
        .agg(array(*label_scores).alias("scores"))
        .withColumns(
            {
                "predicted_category": coalesce(top_category, lit(OTHER)),
                "confidence": zeroifnull(try_divide(lit(1.0), normalizer)),
            }
        )
        .drop("scores")
    )


def backtest_categories(
    warehouse: Warehouse, events: DataFrame, training_end: date
) -> DataFrame:
    """Fit and save a model on labelled events ingested before ``training_end``; predict the rest."""
    is_training = is_labelled() & (to_date("ingested_at") < training_end)
    events = materialize(events.filter(isnotnull("event_ticker")))
    model = warehouse.table(CATEGORY_MODEL).replace(
        train_categories(events.filter(is_training))
    )
    output_cols = {
        "split": when(is_labelled(), "test").otherwise("unlabelled"),
        "declared_category": col("category"),
        "rule_category": rule_category(),
    }
    return predict_categories(
        events.filter(~is_training).withColumns(output_cols), model, list(output_cols)
    )


def learned_event_category(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the predicted and rule-based categories of every event outside the training set."""
    events = read_staged(spark, data_dir, EVENTS, ["category", *CATEGORY_INPUTS])
    return backtest_categories(Warehouse.scratch(spark), events, training_end)
