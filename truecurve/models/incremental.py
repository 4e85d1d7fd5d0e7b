"""Incremental refresh of the models from new loads.

A full build parses the entire raw history. An incremental refresh stores each feed's latest
versions, upserts new documents into them, and rescores only the affected markets. Every step
compares against the stored state before writing, so an interrupted run is always safe to retry.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from truecurve.functions.categories import rule_category
from truecurve.ingest.files import load_files
from truecurve.models import marts
from truecurve.models.publishing import publish_views
from truecurve.models.staging import (
    LOAD_METADATA_COLUMNS,
    VERSION_ORDER,
    latest_table,
    latest_versions,
)
from truecurve.models.summaries import update_summaries
from truecurve.operators.frames import empty_frame
from truecurve.operators.joins import key_filter, lookup, null_safe_semi_join
from truecurve.schemas import EVENTS, FEEDS, MARKETS, Feed
from truecurve.session import run_concurrently, materialize_table
from truecurve.sources.inputs import read_input, read_raw
from truecurve.sources.tables import DELETED_COLUMN
from truecurve.sources.warehouse import Warehouse

# Columns most commonly used by consumers of a market's latest state.
STATE_COLUMNS = (
    "event_ticker",
    "status",
    "result",
    "last_price",
    "volume",
    "close_time",
)

_CHANGE_FEED_COLUMNS = ("category", "probability_bucket", "brier_score")


def _compare_versions(
    incoming: DataFrame, stored: DataFrame, key: str, order_columns: Sequence[str]
) -> DataFrame:
    """Return each incoming ticker's ``merge_action``, or null on a tie in ``order_columns``."""
    version = struct(*order_columns)
    stored_versions = key_filter(incoming, key)(stored).select(
        key, version.alias("stored")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(version > col("stored"), "updated")
        .when(version < col("stored"), "kept")
    )
    joined = lookup(incoming, stored_versions, [key], nulls_match=True)
    return materialize_table(joined.select(key, action.alias("merge_action")))


def _resolve_merge_actions(
    incoming: DataFrame, stored: DataFrame, key: str
) -> DataFrame:
    """Determine the merge action for each incoming ticker.

    The stored ``raw_json`` accounts for most of the table's size, so it is read only to break ties.
    """
    metadata_actions = _compare_versions(incoming, stored, key, VERSION_ORDER[:-1])
    tied = metadata_actions.filter(isnull("merge_action"))
    if tied.isEmpty():
        return metadata_actions
    tiebreak_actions = _compare_versions(
        null_safe_semi_join(incoming, tied, [key]), stored, key, VERSION_ORDER
    )
    resolved = metadata_actions.filter(isnotnull("merge_action"))
    return resolved.unionByName(tiebreak_actions.fillna({"merge_action": "kept"}))


def _overwrite_latest_versions(
    warehouse: Warehouse, feed: Feed, raw_df: DataFrame
) -> DataFrame:
    """Overwrite a feed's latest versions with those in ``raw_df`` and return the stored rows.

    Deduplication already sorts the rows by key, so tasks need not buffer them for a second sort.
    """
    table = replace(latest_table(warehouse, feed), presorted=True)
    return table.replace(latest_versions(raw_df, feed))


def merge_latest(warehouse: Warehouse, feed: Feed, new_raw_df: DataFrame) -> DataFrame:
    """Upsert raw rows into a feed's latest versions, replacing only older versions.

    Returns each ticker in ``new_raw_df`` with its ``merge_action``: inserted, updated or kept.
    """
    table = latest_table(warehouse, feed)
    if not table.commits():
        stored = _overwrite_latest_versions(warehouse, feed, new_raw_df)
        return stored.select(feed.key, lit("inserted").alias("merge_action"))

    if new_raw_df.isEmpty():
        return empty_frame(warehouse.spark, f"{feed.key} string, merge_action string")
    incoming = materialize_table(latest_versions(new_raw_df, feed))
    actions = _resolve_merge_actions(incoming, table.read(), feed.key)
    upsert_keys = actions.filter(col("merge_action") != "kept")
    if not upsert_keys.isEmpty():
        table.upsert(null_safe_semi_join(incoming, upsert_keys, [feed.key]))
    return actions


def compare_details(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two mart snapshots, returning changed markets with ``old`` and ``new`` structs."""
    row_struct = struct(*marts.DETAIL_TYPES)
    before = old_df.select(
        col(MARKETS.key).alias("old_ticker"), row_struct.alias("old")
    )
    after = new_df.select(col(MARKETS.key).alias("new_ticker"), row_struct.alias("new"))
    return (
        before.join(after, col("old_ticker").eqNullSafe(col("new_ticker")), "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(coalesce("new_ticker", "old_ticker").alias(MARKETS.key), "old", "new")
    )


def change_feed(diff_df: DataFrame) -> DataFrame:
    """Format a diff as a change feed: change type plus old and new category, bucket and score."""
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    value_columns = [
        col(f"{side}.{c}").alias(f"{side}_{c}")
        for c in _CHANGE_FEED_COLUMNS
        for side in ("old", "new")
    ]
    return diff_df.select(MARKETS.key, change_type.alias("change_type"), *value_columns)


def _find_miscategorized(details: DataFrame, events: DataFrame) -> DataFrame:
    """Find markets of ``events`` whose category in the mart differs from their event's category.

    Reloading an unchanged event does not rescore its markets, however many it has.
    """
    current_categories = events.select(
        EVENTS.key, coalesce("category", rule_category()).alias("current")
    )
    joined = lookup(details, current_categories, [EVENTS.key], "inner")
    return joined.filter(col("category") != col("current"))


def _read_stored_inputs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    markets = (
        latest_table(warehouse, MARKETS).read().select(MARKETS.key, *marts.MART_INPUTS)
    )
    return markets, latest_table(warehouse, EVENTS).read().select(
        EVENTS.key, "category"
    )


def _has_unchecked_marts(warehouse: Warehouse) -> bool:
    last_commit = marts.details_table(warehouse).last()
    return last_commit is not None and last_commit.label != marts.CHECKED_LABEL


def _score_all(warehouse: Warehouse) -> DataFrame:
    """Rebuild the marts from the stored latest versions and return the change feed."""
    table = marts.details_table(warehouse)
    old_df = table.read()
    new_df = table.replace(marts.market_details(*_read_stored_inputs(warehouse)))
    update_summaries(warehouse)
    return change_feed(compare_details(old_df, new_df))


def _score_changed(
    warehouse: Warehouse, event_tickers: DataFrame, market_tickers: DataFrame
) -> DataFrame:
    """Update the marts for the given events and markets and return the change feed."""
    (markets, events), table = _read_stored_inputs(warehouse), marts.details_table(
        warehouse
    )
    old_df = table.read()
    affected_keys = market_tickers.select(MARKETS.key)
    if not event_tickers.isEmpty():
        filter_by_event = key_filter(event_tickers, EVENTS.key)
        recategorized = _find_miscategorized(
            filter_by_event(old_df), filter_by_event(events)
        ).select(MARKETS.key)
        affected_keys = materialize_table(recategorized.union(affected_keys).distinct())
    filter_affected = key_filter(affected_keys, MARKETS.key)
    markets = materialize_table(filter_affected(markets))
    events = key_filter(markets.select(EVENTS.key).distinct(), EVENTS.key)(events)
    new_df = marts.market_details(markets, events)
    diff_df = materialize_table(compare_details(filter_affected(old_df), new_df))
    changes = change_feed(diff_df)
    if diff_df.isEmpty():
        update_summaries(warehouse)
    else:
        upsert_df = diff_df.selectExpr(
            "coalesce(new, old) AS row", f"new IS NULL AS {DELETED_COLUMN}"
        )
        table.upsert(upsert_df.select("row.*", DELETED_COLUMN), changes=changes)
        update_summaries(warehouse, diff_df)
    return changes


def _merge_and_score(
    warehouse: Warehouse, new_raw_dfs: Sequence[DataFrame]
) -> DataFrame:
    merge_tasks = (
        partial(
            merge_latest, warehouse, feed, warehouse.without_withdrawn(raw_df, feed)
        )
        for feed, raw_df in zip(FEEDS, new_raw_dfs)
    )
    tickers = run_concurrently(warehouse.spark, *merge_tasks)
    if _has_unchecked_marts(warehouse):
        return _score_changed(warehouse, *tickers)
    return _score_all(warehouse)


def _full_refresh(warehouse: Warehouse) -> DataFrame:
    """Rebuild the latest versions and the marts from the full raw history."""

    def rebuild_latest(feed: Feed) -> None:
        _overwrite_latest_versions(warehouse, feed, warehouse.raw(feed))

    run_concurrently(
        warehouse.spark, *(partial(rebuild_latest, feed) for feed in FEEDS)
    )
    return _score_all(warehouse)


def apply_new_versions(
    warehouse: Warehouse, new_events: DataFrame, new_markets: DataFrame
) -> DataFrame:
    """Update the latest versions and all three marts, and return the change feed.

    The resulting marts match those of an unchecked full build. They are overwritten if they are
    missing or come from a checked build. Otherwise only the changed rows are written, and the
    change feed is stored alongside them as the ``changes`` notes.
    """
    changes = _merge_and_score(warehouse, [new_events, new_markets])
    publish_views(warehouse, sources=False)
    return changes


def refresh_models(warehouse: Warehouse) -> DataFrame:
    """Apply all loads since the last refresh, as in :func:`apply_new_versions`.

    The first refresh reads the full history. So does the first refresh after a withdrawal, because
    the versions that replace the withdrawn ones exist only in the history.
    """
    refreshed_state = warehouse.refreshed_state()
    raw_state = warehouse.raw_state()
    if refreshed_state == raw_state and _has_unchecked_marts(warehouse):
        update_summaries(warehouse)
        empty_df = empty_frame(warehouse.spark, marts.DETAILS_SCHEMA)
        changes = change_feed(compare_details(empty_df, empty_df))
    else:
        with warehouse.refreshes.commit(
            "through", f"{raw_state.load}.{raw_state.withdrawal}"
        ):
            if (
                refreshed_state is None
                or refreshed_state.withdrawal != raw_state.withdrawal
            ):
                changes = _full_refresh(warehouse)
            else:
                pending_loads = range(refreshed_state.load + 1, raw_state.load + 1)
                new_raw_dfs = [
                    warehouse.loaded(feed.raw_table, pending_loads) for feed in FEEDS
                ]
                changes = _merge_and_score(warehouse, new_raw_dfs)
    publish_views(warehouse)
    return changes


def upsert_latest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest markets, upsert the landing files, and return states and merge actions."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_concurrently(
        spark,
        lambda: merge_latest(warehouse, MARKETS, read_raw(spark, data_dir, MARKETS)),
        lambda: load_files(warehouse, read_input(spark, data_dir, "landing_lines")),
    )
    actions = merge_latest(warehouse, MARKETS, warehouse.loaded(MARKETS.raw_table))
    latest_df = latest_table(warehouse, MARKETS).read()
    state_df = latest_df.select(MARKETS.key, *STATE_COLUMNS, *LOAD_METADATA_COLUMNS)
    return lookup(state_df, actions, [MARKETS.key], nulls_match=True).fillna(
        {"merge_action": "kept"}
    )


def refresh_market_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, load the landing files, and return the per-market mart's change feed."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_concurrently(
        spark,
        lambda: apply_new_versions(
            warehouse, *(read_raw(spark, data_dir, feed) for feed in FEEDS)
        ),
        lambda: load_files(warehouse, read_input(spark, data_dir, "landing_lines")),
    )
    return apply_new_versions(
        warehouse, *(warehouse.loaded(feed.raw_table) for feed in FEEDS)
    )
