"""Audits of the staged markets for missing, stale or inconsistent data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    struct,
    to_date,
    when,
)

from truecurve.functions.categories import rule_category
from truecurve.functions.scoring import (
    SCORE_INPUTS,
    has_outcome,
    is_scorable,
    is_settled,
)
from truecurve.models.marts import read_categorized
from truecurve.models.staging import VERSION_ORDER, read_staged, typed_versions
from truecurve.operators.frames import explode_records
from truecurve.operators.joins import lookup
from truecurve.operators.versions import latest_with_aggregates
from truecurve.schemas import CENTS, EVENTS, FULL_MARKETS, MARKETS, PRICE_COLUMNS
from truecurve.sources.inputs import read_input, read_raw


def _ensure_typed_versions(markets: DataFrame, columns: list[str]) -> DataFrame:
    """Parse raw rows into typed versions, or return the input unchanged if it is already typed."""
    is_typed = {MARKETS.key, *columns, *VERSION_ORDER} <= set(markets.columns)
    return markets if is_typed else typed_versions(markets, MARKETS, columns)


def find_orphan_events(raw_markets: DataFrame, events: DataFrame) -> DataFrame:
    """Return events referenced by staged markets but never loaded, with market totals for each.

    ``raw_markets`` also accepts typed versions. Only ``waiting_since`` needs superseded versions.
    """
    versions = _ensure_typed_versions(
        raw_markets, ["event_ticker", "volume", *SCORE_INPUTS]
    )
    version = struct(
        *VERSION_ORDER, "event_ticker", "volume", is_scorable().alias("is_scored")
    )
    # Group by market to find its latest version, and by event to find when it was first
    # referenced. Computing both in one aggregation parses the history only once.
    grouping_records = [
        {"is_market": True, "ticker": col("market_ticker"), "version": version},
        {"is_market": False, "ticker": col("event_ticker"), "version": None},
    ]
    ticker_stats = (
        versions.select(explode_records(grouping_records), "ingested_at")
        .groupBy("is_market", "ticker")
        .agg(F.max("version").alias("last"), F.min("ingested_at").alias("since"))
    )
    is_market = col("is_market")
    event_ticker = when(is_market, col("last.event_ticker")).otherwise(col("ticker"))
    event_stats = ticker_stats.groupBy(event_ticker.alias("event_ticker")).agg(
        count_if(is_market).alias("markets"),
        count_if("last.is_scored").alias("scored_markets"),
        F.sum("last.volume").alias("total_volume"),
        F.min(when(~is_market, col("since"))).alias("waiting_since"),
    )
    referenced = event_stats.filter(
        col("event_ticker").isNotNull() & (col("markets") > 0)
    )
    orphans = lookup(
        referenced, events.select("event_ticker"), ["event_ticker"], "left_anti"
    )
    return orphans.withColumn("rule_category", rule_category())


def find_unsettled(raw_markets: DataFrame, state: DataFrame) -> DataFrame:
    """Return unsettled markets that closed before the watermark, which no extract will refetch.

    ``raw_markets`` also accepts typed versions. Only ``was_settled`` needs superseded versions.
    """
    columns = ["event_ticker", "status", "close_time"]
    versions = _ensure_typed_versions(raw_markets, columns).filter(
        isnotnull(MARKETS.key)
    )
    markets = latest_with_aggregates(
        versions,
        [MARKETS.key],
        VERSION_ORDER,
        columns,
        was_settled=bool_or(is_settled()),
    )
    watermark = (
        state.filter(col("feed") == MARKETS.name).select("last_processed_ts").scalar()
    )
    days_overdue = datediff(to_date("mark"), to_date("close_time"))
    return (
        markets.withColumn("mark", watermark)
        .filter((col("close_time") < col("mark")) & ~is_settled())
        .select(
            MARKETS.key, *columns, days_overdue.alias("days_overdue"), "was_settled"
        )
    )


def count_filter_outcomes(categorized: DataFrame) -> DataFrame:
    """Summarize, per category, the markets and volume scored or excluded by each scoring filter."""
    filter_outcome = (
        when(~is_settled(), "not_settled")
        .when(~has_outcome(), "no_outcome")
        .when(col("last_price").isNull(), "no_price")
        .otherwise("scored")
    )
    share = col("markets") / F.sum("markets").over(Window.partitionBy("category"))
    return (
        categorized.groupBy("category", filter_outcome.alias("fate"))
        .agg(count("*").alias("markets"), F.sum("volume").alias("total_volume"))
        .select("category", "fate", "markets", share.alias("share"), "total_volume")
    )


def find_contradictions(markets: DataFrame) -> DataFrame:
    """Return one row per staged market and failed consistency check. Nulls never fail a check."""
    yes_bid = col("yes_bid")
    yes_ask = col("yes_ask")
    volume = col("volume")
    payout = when(col("result") == "yes", 100).when(col("result") == "no", 0)
    violations = {
        "price_range": (least(*PRICE_COLUMNS) < 0) | (greatest(*PRICE_COLUMNS) > 100),
        "crossed_quote": yes_bid > yes_ask,
        "sides_disagree": (yes_bid + col("no_ask") != 100)
        | (yes_ask + col("no_bid") != 100),
        "negative_volume": volume < 0,
        "price_without_trades": (volume == 0) & col("last_price").isNotNull(),
        "settlement_mismatch": col("settlement_value") != payout,
    }
    checks = explode_records(
        {"problem": name, "found": cond} for name, cond in violations.items()
    )
    audited = markets.select(
        MARKETS.key, checks, "batch_id", is_scorable().alias("is_scored")
    )
    return audited.filter("found").drop("found")


def compare_price_units(markets: DataFrame) -> DataFrame:
    """Return markets whose ``last_price_dollars`` does not match their price in cents.

    ``finding`` is ``recoverable`` if the price in cents is missing or unparseable, and ``conflict``
    otherwise. ``affects_marts`` is true if using the dollar price would add or change a scored
    market.
    """
    price_cents = (col("last_price_dollars") * 100).cast(CENTS)
    return markets.filter(
        price_cents.isNotNull() & ~price_cents.eqNullSafe(col("last_price"))
    ).select(
        MARKETS.key,
        "batch_id",
        "last_price",
        price_cents.alias("price_from_dollars"),
        when(isnull("last_price"), "recoverable")
        .otherwise("conflict")
        .alias("finding"),
        (is_settled() & has_outcome()).alias("affects_marts"),
    )


def orphan_event_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events to backfill: those referenced by markets but never loaded."""
    events = read_staged(spark, data_dir, EVENTS, [])
    return find_orphan_events(read_raw(spark, data_dir, MARKETS), events)


def unsettled_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets to refetch because the watermark passed them before they settled."""
    state = read_input(spark, data_dir, "ingestion_metadata")
    return find_unsettled(read_raw(spark, data_dir, MARKETS), state)


def scoring_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many markets in each category are filtered out before scoring, and why."""
    return count_filter_outcomes(
        read_categorized(spark, data_dir, "volume", *SCORE_INPUTS)
    )


def market_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report markets with inconsistent prices, quotes, volume or settlement values."""
    columns = [*SCORE_INPUTS, *PRICE_COLUMNS, "volume", "settlement_value"]
    return find_contradictions(read_staged(spark, data_dir, MARKETS, columns))


def dollar_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cent prices that conflict with, or are recoverable from, the newer dollar field."""
    columns = [*SCORE_INPUTS, "last_price_dollars"]
    return compare_price_units(read_staged(spark, data_dir, FULL_MARKETS, columns))
