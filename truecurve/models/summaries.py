"""Incremental maintenance of the two summary marts from changes to the per-market mart.

Both are derived from exact totals per category, price and outcome, which are stored and are much
smaller than the mart. A change is applied by adding its new rows and subtracting its old ones. The
totals and summaries are labelled with the mart commit they were derived from, so a table left stale
by an interrupted run is detected and recomputed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, try_divide, when

from truecurve.functions import totals
from truecurve.functions.scoring import squared
from truecurve.models import marts
from truecurve.operators.frames import union_all
from truecurve.operators.joins import key_filter, lookup, null_safe_anti_join
from truecurve.session import run_concurrently, materialize_table
from truecurve.sources.folders import Commit, CommitLog
from truecurve.sources.warehouse import Warehouse

PRICE_TOTALS = "price_totals"

_GRAIN_COLUMNS = [
    "category",
    "probability_bucket",
    "predicted_prob",
    "actual_outcome",
    "brier_score",
]
_SUM_COLUMNS = [*totals.TOTAL_TYPES, "total_volume", "volumes"]


def _price_totals(details: DataFrame) -> DataFrame:
    return details.groupBy(*_GRAIN_COLUMNS).agg(
        *totals.score_totals(),
        F.sum("volume").alias("total_volume"),
        count("volume").alias("volumes"),
        F.min("close_time").alias("earliest_market"),
        F.max("close_time").alias("latest_market"),
    )


def _roll_up_totals(
    totals_df: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    return totals_df.groupBy(*keys).agg(
        *totals.merged_totals(),
        F.sum("total_volume").cast("decimal(30,0)").alias("total_volume"),
        F.sum("volumes").alias("volumes"),
        F.min("earliest_market").alias("earliest_market"),
        F.max("latest_market").alias("latest_market"),
        *extra_aggs,
    )


def _apply_deltas(
    totals_df: DataFrame, changes: DataFrame, details: DataFrame
) -> DataFrame:
    """Update the totals, recomputing only categories that lost their earliest or latest market."""
    old, new = (
        changes.dropna(subset=[side]).select(f"{side}.*") for side in ("old", "new")
    )
    retractions = _price_totals(old).withColumns(
        {name: -col(name) for name in _SUM_COLUMNS}
    )
    updated = _roll_up_totals(
        union_all([totals_df, retractions, _price_totals(new)]), _GRAIN_COLUMNS
    ).filter("markets > 0")

    same_category_and_time = expr(
        "(old.category, old.close_time) <=> (new.category, new.close_time)"
    )
    removed = changes.filter(~same_category_and_time).select("old.*")
    stale_categories = (
        lookup(removed, _roll_up_totals(totals_df, ["category"]), ["category"])
        .filter("close_time IN (earliest_market, latest_market)")
        .select("category")
        .distinct()
    )
    if stale_categories.isEmpty():
        return updated
    stale_categories = materialize_table(stale_categories)
    recomputed = _price_totals(key_filter(stale_categories, "category")(details))
    return null_safe_anti_join(updated, stale_categories, ["category"]).unionByName(
        recomputed
    )


def _summarize_by_category(totals_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("category")
    mean = F.sum("brier_total").over(window).cast("double") / F.sum("markets").over(
        window
    )
    deviations = totals_df.withColumn(
        "squares", col("markets") * squared(col("brier_score") - mean)
    )
    variance = try_divide(F.sum("squares"), F.sum("markets") - 1)
    return _roll_up_totals(deviations, ["category"], variance.alias("variance")).select(
        "category",
        col("markets").alias("total_markets"),
        *totals.rounded_means(),
        totals.rounded_root(sqrt("variance")).alias("stddev_brier_score"),
        "earliest_market",
        "latest_market",
        when(col("volumes") > 0, col("total_volume")).alias("total_volume"),
    )


def _summarize_by_bucket(totals_df: DataFrame) -> DataFrame:
    return marts.calibration_curve_from_totals(
        _roll_up_totals(totals_df, ["category", "probability_bucket"])
    )


def _is_derived_from(table: CommitLog, source_commit: Commit) -> bool:
    last_commit = table.last()
    return last_commit is not None and last_commit.label == str(source_commit.number)


def update_summaries(warehouse: Warehouse, changes: DataFrame | None = None) -> None:
    """Refresh the summaries from the stored per-market mart, skipping those already up to date.

    If the mart's latest commit was an upsert, ``changes`` holds its ``old`` and ``new`` structs.
    """
    details = marts.details_table(warehouse)
    totals_table = warehouse.table(PRICE_TOTALS)
    *earlier_commits, latest_commit = details.commits()
    builders = {
        marts.CALIBRATION: _summarize_by_category,
        marts.BUCKETS: _summarize_by_bucket,
    }
    stale_marts = [
        name
        for name in builders
        if not _is_derived_from(warehouse.table(name), latest_commit)
    ]
    if not stale_marts:
        return
    label = str(latest_commit.number)
    if _is_derived_from(totals_table, latest_commit):
        totals_df = totals_table.read()
    elif changes is not None and _is_derived_from(totals_table, earlier_commits[-1]):
        totals_df = totals_table.replace(
            _apply_deltas(totals_table.read(), changes, details.read()), label
        )
    else:
        totals_df = totals_table.replace(_price_totals(details.read()), label)
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.table(name).replace, builders[name](totals_df), label)
            for name in stale_marts
        ),
    )
