"""Version history models: state intervals, result revisions, compaction and as-of snapshots.

The history can be heavily skewed toward one ticker, especially the null ticker, so every scan over
a ticker's versions uses :class:`OrderedGroups`. Plain window functions are used only on data that
has already been reduced to one row per calendar month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from truecurve.functions import totals
from truecurve.functions.categories import rule_category
from truecurve.functions.documents import digest
from truecurve.functions.scoring import (
    SCORE_INPUTS,
    has_outcome,
    is_scorable,
    is_settled,
)
from truecurve.functions.times import month_start
from truecurve.models.marts import score_markets
from truecurve.models.staging import (
    LOAD_METADATA_COLUMNS,
    VERSION_ORDER,
    with_ticker_key,
    snapshots,
    stage_feed,
    typed_versions,
)
from truecurve.operators.frames import union_all
from truecurve.operators.joins import lookup
from truecurve.operators.ordered import OrderedGroups, next_value, previous_non_null
from truecurve.operators.versions import latest_per_key, latest_with_aggregates
from truecurve.schemas import EVENTS, MARKETS, Feed
from truecurve.session import materialize
from truecurve.sources.inputs import read_raw
from truecurve.sources.warehouse import Warehouse

_SCORING_COLUMNS = ("event_ticker", *SCORE_INPUTS)
_LIFECYCLE_COLUMNS = ("status", "result")


def _timelines(
    raw_df: DataFrame, feed: Feed, state_columns: Sequence[str]
) -> OrderedGroups:
    return OrderedGroups.of(
        snapshots(raw_df, feed, state_columns), [feed.key], ["ingested_at"]
    )


def build_state_intervals(
    raw_df: DataFrame, feed: Feed, state_columns: Sequence[str]
) -> DataFrame:
    """Build contiguous SCD Type 2 intervals per ticker, tracking changes in ``state_columns``."""
    runs = _timelines(raw_df, feed, state_columns).numbering_runs(
        struct(*state_columns), "run_no", next_load=next_value(col("ingested_at"))
    )
    valid_to = max_by("next_load", "ingested_at")
    intervals = runs.summarize(
        "run_no",
        *state_columns,
        valid_from=F.min("ingested_at"),
        valid_to=valid_to,
        snapshots=count("*"),
        is_current=valid_to.isNull(),
    )
    return intervals.select(
        feed.key, "valid_from", "valid_to", *state_columns, "snapshots", "is_current"
    )


def find_revisions(raw_markets: DataFrame) -> DataFrame:
    """Find markets whose settled yes/no result was later reversed or withdrawn."""
    is_resolved = is_settled() & has_outcome()
    settled_result = when(is_resolved, col("result"))
    result_ingested_at = when(is_resolved, col("ingested_at"))
    transitions = _timelines(raw_markets, MARKETS, _LIFECYCLE_COLUMNS).looking(
        earlier_verdict=previous_non_null(settled_result),
        was_verdict=previous_non_null(is_resolved),
    )
    markets = transitions.summarize(
        first_result=min_by("result", result_ingested_at),
        first_verdict_at=F.min(result_ingested_at),
        last_result=max_by("result", result_ingested_at),
        reversals=count_if(settled_result != col("earlier_verdict")),
        withdrawals=count_if(col("was_verdict") & ~is_resolved),
        still_settled=max_by(is_resolved, "ingested_at"),
    )
    return markets.filter((col("reversals") > 0) | (col("withdrawals") > 0))


def compact_history(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Collapse each ticker's consecutive duplicate documents into one row per run."""
    versions = with_ticker_key(raw_df, feed).withColumn(
        "digest", digest(col("raw_json"))
    )
    ordered = OrderedGroups.of(
        versions, [feed.key], LOAD_METADATA_COLUMNS, wide="raw_json"
    )
    last_load = F.max(struct(*LOAD_METADATA_COLUMNS))
    return ordered.numbering_runs(col("digest"), "run_no").summarize(
        "run_no",
        first_ingested_at=F.min("ingested_at"),
        last_ingested_at=last_load["ingested_at"],
        last_batch_id=last_load["batch_id"],
        copies=count("*"),
        raw_json=any_value("raw_json"),
    )


def find_recategorized(raw_markets: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Find scored markets whose current category differs from their category at load time.

    This is an as-of join: markets and event versions are unioned and sorted per event, and each
    market takes the preceding event version. An equi-join on the event key would pair every market
    with every version.
    """
    event_versions = materialize(snapshots(raw_events, EVENTS, ["category"]))
    event_rows = event_versions.select(
        EVENTS.key,
        "ingested_at",
        lit(False).alias("is_market"),
        struct("ingested_at", "category").alias("version"),
    )
    market_rows = (
        stage_feed(raw_markets, MARKETS, _SCORING_COLUMNS)
        .filter(is_scorable())
        .select(EVENTS.key, "ingested_at", lit(True).alias("is_market"), MARKETS.key)
    )
    timelines = OrderedGroups.of(
        union_all([event_rows, market_rows]),
        [EVENTS.key],
        ["ingested_at", "is_market", MARKETS.key],
    )
    markets_as_of = timelines.looking(
        known=previous_non_null(col("version"))
    ).rows.filter("is_market")
    latest_events = latest_with_aggregates(
        event_versions, [EVENTS.key], ["ingested_at"], ["category"]
    )
    compared = lookup(markets_as_of, latest_events, [EVENTS.key]).select(
        MARKETS.key,
        EVENTS.key,
        "ingested_at",
        col("known.ingested_at").alias("event_version_at"),
        coalesce("known.category", rule_category()).alias("category_then"),
        coalesce("category", rule_category()).alias("category_now"),
    )
    return compared.filter(col("category_then") != col("category_now"))


def _month_end_versions(raw_df: DataFrame, feed: Feed, columns: list[str]) -> DataFrame:
    """Return the latest version per ticker and month, valid for the months ``[since, until)``."""
    versions = typed_versions(raw_df, feed, columns).withColumn(
        "since", month_start("ingested_at")
    )
    ticker_window = Window.partitionBy(feed.key).orderBy("since")
    month_ends = latest_per_key(versions, [feed.key, "since"], VERSION_ORDER).drop(
        *VERSION_ORDER
    )
    return month_ends.withColumn("until", lead("since").over(ticker_window))


def restate_by_month(raw_markets: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Reconstruct the category mart as of each month end in the load history.

    Markets are pre-aggregated by the range of months in which their score and category were valid.
    Only these aggregates are exploded into months, so the work does not multiply with the length
    of the history. Each event's collected periods are bounded at one entry per calendar month.
    """
    period = struct("since", "until", "category")
    event_periods = (
        _month_end_versions(raw_events, EVENTS, ["category"])
        .groupBy(EVENTS.key)
        .agg(collect_list(period).alias("periods"), F.min("since").alias("known_since"))
    )
    pre_event_period = struct(
        lit(None).cast("date").alias("since"),
        col("known_since").alias("until"),
        lit(None).cast("string").alias("category"),
    )
    all_periods = concat(array(pre_event_period), coalesce("periods", array()))
    last_ingested_at = raw_markets.agg(F.max("ingested_at")).scalar()
    scored = score_markets(
        _month_end_versions(raw_markets, MARKETS, list(_SCORING_COLUMNS))
    )
    interval_totals = (
        lookup(scored, event_periods, [EVENTS.key])
        .withColumn("period", explode(all_periods))
        .withColumns(
            {
                "category": coalesce("period.category", rule_category()),
                "since": greatest("since", "period.since"),
                "until": least(
                    "until",
                    "period.until",
                    add_months(month_start(last_ingested_at), 1),
                ),
            }
        )
        .filter(col("since") < col("until"))
        .groupBy("category", "since", "until")
        .agg(*totals.score_totals())
    )
    months = sequence("since", add_months("until", -1), expr("INTERVAL 1 MONTH"))
    total_markets = col("markets").alias("total_markets")
    return (
        interval_totals.withColumn("as_of_month", explode(months))
        .groupBy("as_of_month", "category")
        .agg(*totals.merged_totals())
        .select("as_of_month", "category", total_markets, *totals.rounded_means())
    )


def market_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the status and result intervals of each market."""
    intervals = build_state_intervals(
        read_raw(spark, data_dir, MARKETS), MARKETS, _LIFECYCLE_COLUMNS
    )
    return Warehouse.scratch(spark).table("market_status_history").replace(intervals)


def event_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each event's category intervals, to explain differences between reports."""
    intervals = build_state_intervals(
        read_raw(spark, data_dir, EVENTS), EVENTS, ["category"]
    )
    return Warehouse.scratch(spark).table("event_category_history").replace(intervals)


def result_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets with a reversed or withdrawn result; each one silently restates the marts."""
    return find_revisions(read_raw(spark, data_dir, MARKETS))


def compact_raw_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the compacted market history, leaving the raw table unchanged."""
    compacted = compact_history(read_raw(spark, data_dir, MARKETS), MARKETS)
    return Warehouse.scratch(spark).table("compacted_markets").replace(compacted)


def recategorized_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored markets whose category changed after their latest version was loaded."""
    return find_recategorized(
        read_raw(spark, data_dir, MARKETS), read_raw(spark, data_dir, EVENTS)
    )


def calibration_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category mart as of each month end."""
    return restate_by_month(
        read_raw(spark, data_dir, MARKETS), read_raw(spark, data_dir, EVENTS)
    )
