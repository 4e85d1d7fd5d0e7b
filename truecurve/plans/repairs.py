"""Raw table repairs: backfill records the daily extract missed and roll back bad batches."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from truecurve.functions.times import month_start, timestamp_ntz_literal
from truecurve.ingest.files import raw_table_name
from truecurve.ingest.pages import extract_page_documents
from truecurve.ingest.state import read_state
from truecurve.models import marts
from truecurve.models.incremental import refresh_models
from truecurve.models.staging import (
    LOAD_METADATA_COLUMNS,
    VERSION_ORDER,
    current_staging,
    latest_versions,
    ticker_versions,
    typed_versions,
)
from truecurve.operators.frames import explode_records, union_all
from truecurve.operators.joins import lookup, null_safe_semi_join
from truecurve.operators.versions import latest_per_key
from truecurve.plans.build import BUILD_INPUTS, StagedFeeds, update_models
from truecurve.quality.market_audits import find_orphan_events, find_unsettled
from truecurve.schemas import EVENTS, FEEDS, MARKETS, SNAPSHOT_CLOCK, Feed
from truecurve.session import materialize_all, materialize_table
from truecurve.sources.folders import Commit
from truecurve.sources.inputs import read_input, read_raw
from truecurve.sources.warehouse import Warehouse

BACKFILL_CLOCK = SNAPSHOT_CLOCK + timedelta(hours=1)

_TICKER_KEYS = ["feed", "ticker"]
_FETCH_ORDER = ["fetched_at", "page_id", "doc_no"]


def _stage_before_load(warehouse: Warehouse, batch_id: str) -> StagedFeeds:
    """Materialize each feed's latest versions so that they are parsed only once.

    ``raw_json`` is only a tiebreaker within a batch, so it is retained only for the incoming batch.
    """
    tiebreaker_json = when(col("batch_id") == batch_id, col("raw_json"))
    latest_dfs = (
        latest_versions(warehouse.raw(feed), feed, BUILD_INPUTS[feed]).withColumn(
            "raw_json", tiebreaker_json
        )
        for feed in FEEDS
    )
    return dict(zip(FEEDS, materialize_all(*latest_dfs)))


def _stage_after_load(
    warehouse: Warehouse, staged: StagedFeeds, commit: Commit
) -> StagedFeeds:
    """Merge ``commit`` into ``staged`` and return the latest versions, parsing only new rows."""

    def merge_feed(feed: Feed) -> DataFrame:
        raw = warehouse.without_withdrawn(
            warehouse.loaded(feed.raw_table, [commit.number]), feed
        )
        versions = staged[feed].unionByName(
            typed_versions(raw, feed, BUILD_INPUTS[feed])
        )
        return latest_per_key(versions, [feed.key], VERSION_ORDER)

    return {feed: merge_feed(feed) for feed in FEEDS}


def find_overdue_tickers(
    warehouse: Warehouse, staged: StagedFeeds | None = None
) -> DataFrame:
    """Return ``feed`` and ``ticker`` for missing events and unsettled markets behind the watermark.

    Pass the latest versions, including their ``VERSION_ORDER`` columns, as ``staged`` to avoid
    scanning the raw history.
    """
    markets = staged[MARKETS] if staged else warehouse.raw(MARKETS)
    events = staged[EVENTS] if staged else current_staging(warehouse, EVENTS, [])
    overdue_by_feed = {
        MARKETS: find_unsettled(markets, read_state(warehouse)),
        EVENTS: find_orphan_events(markets, events),
    }
    return union_all(
        df.select(lit(feed.name).alias("feed"), col(feed.key).alias("ticker"))
        for feed, df in overdue_by_feed.items()
    )


def backfill(
    warehouse: Warehouse, pages: DataFrame, clock: datetime, incremental: bool = False
) -> DataFrame:
    """Load the latest document in ``pages`` for each overdue ticker and update the models.

    Returns the overdue tickers, with ``page_id`` and ``doc_no`` set where a document was found.
    Both feeds are loaded in a single commit and the watermarks are unchanged. Rerunning with the
    same ``clock`` skips the load and completes any pending model updates.
    """
    batch_id = clock.isoformat()
    # A full build shares the latest versions with the audits. An incremental refresh uses its own
    # persisted copy.
    staged = None if incremental else _stage_before_load(warehouse, batch_id)
    overdue = materialize_table(find_overdue_tickers(warehouse, staged))
    candidates = lookup(
        extract_page_documents(pages), overdue, _TICKER_KEYS, "left_semi"
    )
    latest_docs = materialize_table(
        latest_per_key(candidates, _TICKER_KEYS, _FETCH_ORDER)
    )
    label = f"backfill-{clock:%Y%m%dT%H%M%S.%f}"
    if not warehouse.loads.find(label) and not latest_docs.isEmpty():
        docs_with_metadata = latest_docs.select(
            concat("feed", lit(f"/{label}")).alias("file_name"),
            "feed",
            lit(batch_id).alias("batch_id"),
            timestamp_ntz_literal(clock).alias("ingested_at"),
            col("document").alias("raw_json"),
        )
        raw_rows = docs_with_metadata.withColumn("destination", raw_table_name()).drop(
            "feed"
        )
        files = (
            docs_with_metadata.drop("raw_json")
            .withColumnRenamed("ingested_at", "loaded_at")
            .distinct()
        )
        commit = warehouse.append_load(raw_rows, files, label)
        if staged:
            staged = _stage_after_load(warehouse, staged, commit)
    update_models(warehouse, incremental, staged)
    return lookup(
        overdue, latest_docs.select(*_TICKER_KEYS, "page_id", "doc_no"), _TICKER_KEYS
    )


def withdraw(warehouse: Warehouse, batches: Mapping[Feed, DataFrame]) -> DataFrame:
    """Remove the given ``batch_id`` values from each feed's raw table and return the mart changes.

    The rows are quarantined in a single commit, and affected tickers fall back to earlier versions.
    Withdrawal is permanent and idempotent: repeating it writes nothing unless an interrupted run
    left the marts stale.
    """
    # Materialize the batch list so the planner knows its size. Otherwise the join shuffles the
    # full history to match a few batches.
    id_dfs = (
        batches[feed].select(lit(feed.name).alias("feed"), "batch_id")
        for feed in batches
    )
    batch_ids = materialize_table(union_all(id_dfs).distinct())

    def select_batch_rows(feed: Feed) -> DataFrame:
        raw = warehouse.raw(feed).withColumn("feed", lit(feed.name))
        return null_safe_semi_join(
            raw, batch_ids.filter(col("feed") == feed.name), ["batch_id"]
        )

    withdrawn = materialize_table(union_all(map(select_batch_rows, batches)))
    if not withdrawn.isEmpty():
        with warehouse.withdrawals.commit("withdrawal") as commit:
            withdrawn.write.parquet(f"{commit.path}/documents")
            withdrawn.select("feed", "batch_id").distinct().write.parquet(
                f"{commit.path}/batches"
            )
    return refresh_models(warehouse)


def _withdrawn_and_current(warehouse: Warehouse) -> DataFrame:
    """Return the withdrawn versions and each ticker's current version.

    These determine a withdrawal's effects. The withdrawal has already persisted both, so the raw
    history is not parsed again.
    """
    quarantine = warehouse.withdrawn_rows()
    withdrawn = ticker_versions(
        *(quarantine.filter(col("feed") == feed.name) for feed in FEEDS)
    )
    current_dfs = (
        current_staging(warehouse, feed, []).select(
            lit(feed.name).alias("feed"),
            col(feed.key).alias("ticker"),
            *LOAD_METADATA_COLUMNS,
        )
        for feed in FEEDS
    )
    return union_all(
        [withdrawn.select(*_TICKER_KEYS, *LOAD_METADATA_COLUMNS), *current_dfs]
    )


def withdrawal_effects(versions: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Classify each ticker that has withdrawn rows as ``removed``, ``reverted`` or ``kept``."""
    batches = withdrawn.select(
        "feed", "batch_id", lit(True).alias("withdrawn")
    ).distinct()
    load_key = struct(*LOAD_METADATA_COLUMNS)
    current_load = F.max(when(isnull("withdrawn"), load_key))
    effect = when(current_load.isNull(), "removed").when(
        current_load == F.max(load_key), "kept"
    )
    return (
        lookup(versions, batches, ["feed", "batch_id"])
        .groupBy(*_TICKER_KEYS)
        .agg(
            count("withdrawn").alias("withdrawn_rows"),
            effect.otherwise("reverted").alias("effect"),
            current_load["batch_id"].alias("current_batch_id"),
        )
        .filter(col("withdrawn_rows") > 0)
    )


def with_scored_markets(
    tickers: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Add each ticker's row count and category from two snapshots of the per-market mart."""
    snapshots = {"before": before, "after": after}
    ticker_keys = explode_records(
        {"feed": feed.name, "ticker": col(feed.key)} for feed in FEEDS
    )
    keyed_dfs = (
        df.select(ticker_keys, col("category").alias(label))
        for label, df in snapshots.items()
    )
    ticker_stats = (
        union_all(keyed_dfs)
        .filter(isnotnull("ticker") | (col("feed") == MARKETS.name))
        .groupBy(*_TICKER_KEYS)
        .agg(
            *(count(label).alias(f"scored_{label}") for label in snapshots),
            *(F.min(label).alias(f"category_{label}") for label in snapshots),
        )
    )
    joined = lookup(tickers, ticker_stats, _TICKER_KEYS, nulls_match=True)
    return joined.fillna(0, [f"scored_{label}" for label in snapshots])


def backfill_run(
    spark: SparkSession, data_dir: str, clock: datetime = BACKFILL_CLOCK
) -> DataFrame:
    """Backfill overdue markets and missing events from saved API pages and report the changes."""
    warehouse = Warehouse.scratch(spark, data_dir)
    overdue = backfill(warehouse, read_input(spark, data_dir, "api_pages"), clock)
    after = marts.read_mart(warehouse, marts.DETAILS)
    return with_scored_markets(overdue, marts.read_details(spark, data_dir), after)


def withdraw_batches(
    spark: SparkSession, data_dir: str, month: date = date(2025, 10, 1)
) -> DataFrame:
    """Withdraw every batch with a row ingested in ``month`` and report the effect per ticker."""
    warehouse = Warehouse.scratch(spark, data_dir)
    raw_dfs = {feed: read_raw(spark, data_dir, feed) for feed in FEEDS}
    withdraw(
        warehouse,
        {
            feed: raw_dfs[feed].filter(month_start("ingested_at") == month)
            for feed in FEEDS
        },
    )
    effects = withdrawal_effects(
        _withdrawn_and_current(warehouse), warehouse.withdrawn_batches()
    )
    after = marts.read_mart(warehouse, marts.DETAILS)
    return with_scored_markets(effects, marts.read_details(spark, data_dir), after)
