"""Stateful per-key aggregations over the raw streams.

Each monitor is an order-independent aggregation, so late and duplicate documents need no special
handling. Monitors work on both batch and streaming DataFrames.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from truecurve.functions.scoring import is_scorable, score_columns
from truecurve.models.incremental import STATE_COLUMNS
from truecurve.models.staging import (
    LOAD_METADATA_COLUMNS,
    VERSION_ORDER,
    typed_versions,
)
from truecurve.operators.frames import union_all
from truecurve.operators.versions import latest_with_aggregates
from truecurve.schemas import EVENTS, MARKET_STATUSES, MARKETS, Feed
from truecurve.sources.inputs import stream_input
from truecurve.sources.tables import KeyedTable
from truecurve.sources.warehouse import Warehouse
from truecurve.streaming import sinks

LATE_AFTER_HOURS = 24


def latest_markets(raw_markets: DataFrame) -> DataFrame:
    """Return each market's latest version, version count and first-seen timestamp."""
    return latest_with_aggregates(
        typed_versions(raw_markets, MARKETS, STATE_COLUMNS),
        [MARKETS.key],
        VERSION_ORDER,
        [*STATE_COLUMNS, *LOAD_METADATA_COLUMNS],
        versions=count("*"),
        first_seen=F.min("ingested_at"),
    )


def daily_load_quality(raw_markets: DataFrame) -> DataFrame:
    """Count documents, null keys, close times and prices, and invalid statuses per load date."""
    columns = ["event_ticker", "close_time", "last_price", "status"]
    checks = {
        "null_tickers": isnull("market_ticker"),
        "null_event_tickers": isnull("event_ticker"),
        "null_close_times": isnull("close_time"),
        "null_prices": isnull("last_price"),
        "bad_statuses": isnull("status") | ~col("status").isin(*MARKET_STATUSES),
    }
    return (
        typed_versions(raw_markets, MARKETS, columns)
        .groupBy(to_date("ingested_at").alias("load_date"))
        .agg(
            count("*").alias("documents"),
            *(count_if(cond).alias(name) for name, cond in checks.items()),
        )
    )


def first_settlements(raw_markets: DataFrame) -> DataFrame:
    """Score each market's first scorable version and flag markets with conflicting results."""
    versions = typed_versions(raw_markets, MARKETS, ["status", "result", "last_price"])
    scores = score_columns()
    return (
        versions.filter(is_scorable() & isnotnull(MARKETS.key))
        .groupBy(MARKETS.key)
        .agg(
            F.min(struct(*VERSION_ORDER, "result", "last_price")).alias("first"),
            (F.min("result") != F.max("result")).alias("is_contradicted"),
        )
        .select(MARKETS.key, "first.*", "is_contradicted")
        .select(
            MARKETS.key,
            col("ingested_at").alias("settled_at"),
            "result",
            *(scores[name].alias(name) for name in ("predicted_prob", "brier_score")),
            "is_contradicted",
        )
    )


def event_arrivals(raw_events: DataFrame, raw_markets: DataFrame) -> DataFrame:
    """Classify each event referenced by a market as on time, late or missing.

    The two feeds are unioned and aggregated. A stream-stream join would have to keep every row in
    state and could not update a missing event once it arrives.
    """
    combined_df = union_all(
        typed_versions(raw, feed, ["event_ticker"]).select(
            "event_ticker", col("ingested_at").alias(time_col)
        )
        for raw, feed, time_col in (
            (raw_markets, MARKETS, "market_at"),
            (raw_events, EVENTS, "event_at"),
        )
    )
    deadline = col("first_market_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    arrival_status = (
        when(isnull("first_event_at"), "missing")
        .when(col("first_event_at") > deadline, "late")
        .otherwise("on_time")
    )
    return (
        combined_df.filter(isnotnull("event_ticker"))
        .groupBy("event_ticker")
        .agg(
            F.min("market_at").alias("first_market_at"),
            F.min("event_at").alias("first_event_at"),
        )
        .filter(isnotnull("first_market_at"))
        .withColumn("arrival", arrival_status)
    )


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation with its input feeds and output table."""

    name: str
    key: str
    feeds: tuple[Feed, ...]
    aggregate: Callable[..., DataFrame]

    def table(self, warehouse: Warehouse) -> KeyedTable:
        """Return the output table, which can be read while the stream runs."""
        schema = self.aggregate(*(warehouse.raw(feed) for feed in self.feeds)).schema
        return warehouse.keyed_table(self.name, self.key, schema.toNullable().toDDL())

    def start(
        self, warehouse: Warehouse, *streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on one raw stream per feed, resuming any checkpoint in ``warehouse``."""
        return sinks.start_upsert_stream(
            warehouse, self.table(warehouse), self.aggregate(*streams), every
        )

    def run(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the raw tables in ``data_dir`` to completion and return the output table."""
        warehouse = Warehouse.scratch(spark)
        streams = (stream_input(spark, data_dir, feed.raw_table) for feed in self.feeds)
        self.start(warehouse, *streams).awaitTermination()
        return self.table(warehouse).read()


LATEST_MARKETS = Monitor("live_markets", MARKETS.key, (MARKETS,), latest_markets)
DAILY_LOAD_QUALITY = Monitor(
    "daily_load_quality", "load_date", (MARKETS,), daily_load_quality
)
FIRST_SETTLEMENTS = Monitor(
    "first_settlements", MARKETS.key, (MARKETS,), first_settlements
)
EVENT_ARRIVALS = Monitor(
    "event_arrivals", EVENTS.key, (EVENTS, MARKETS), event_arrivals
)
MONITORS = (LATEST_MARKETS, DAILY_LOAD_QUALITY, FIRST_SETTLEMENTS, EVENT_ARRIVALS)


def stream_latest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw markets and return each market's latest state."""
    return LATEST_MARKETS.run(spark, data_dir)


def stream_daily_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw markets and return data quality counts per load date."""
    return DAILY_LOAD_QUALITY.run(spark, data_dir)


def stream_first_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw markets and return their first settlements, flagging later conflicts."""
    return FIRST_SETTLEMENTS.run(spark, data_dir)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds, flagging events that arrive over a day after their first market or never."""
    return EVENT_ARRIVALS.run(spark, data_dir)
