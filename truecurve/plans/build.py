"""Full builds of the models: staging views first, then the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from truecurve.models import marts
from truecurve.models.incremental import refresh_models
from truecurve.models.publishing import publish_views
from truecurve.models.staging import current_staging, stage_feed
from truecurve.operators.frames import alias_columns, union_all
from truecurve.quality.column_tests import (
    failing_rows,
    passes_error_tests,
    stage_and_flag_models,
)
from truecurve.schemas import EVENTS, FEEDS, MARKETS, Feed
from truecurve.session import materialize, materialize_all
from truecurve.sources.warehouse import Warehouse

QUARANTINED_ROWS = "quarantined_rows"

# The staged columns that a build reads from each feed, in addition to the key.
BUILD_INPUTS = {MARKETS: marts.MART_INPUTS, EVENTS: ("category",)}

# The latest records of each feed, with at least its key and ``BUILD_INPUTS`` columns.
StagedFeeds = Mapping[Feed, DataFrame]


def register_views(warehouse: Warehouse) -> None:
    """Register the two staging models and the three stored marts as temporary views."""
    for feed in FEEDS:
        current_staging(warehouse, feed).createOrReplaceTempView(feed.staging_view)
    for name in marts.MARTS:
        marts.read_mart(warehouse, name).createOrReplaceTempView(name)


def _store_marts(
    warehouse: Warehouse, markets: DataFrame, events: DataFrame, label: str = ""
) -> None:
    marts.replace_marts(warehouse, markets, events, label)
    publish_views(warehouse)
    register_views(warehouse)


def _mart_inputs(
    warehouse: Warehouse, strict: bool, staged: StagedFeeds | None = None
) -> list[DataFrame]:
    """Return the staged markets and events. A strict build reads every column to validate it."""
    staged = staged or {
        feed: stage_feed(warehouse.raw(feed), feed, None if strict else columns, strict)
        for feed, columns in BUILD_INPUTS.items()
    }
    return [
        staged[feed].select(feed.key, *BUILD_INPUTS[feed]) for feed in (MARKETS, EVENTS)
    ]


def rebuild_models(
    warehouse: Warehouse, strict: bool = False, staged: StagedFeeds | None = None
) -> None:
    """Rebuild the marts from the full raw history and register all five models.

    With ``strict``, a value that does not fit its column's type fails the build and leaves the
    existing marts intact. If the full history is already staged, pass ``staged`` to use it as is.
    """
    _store_marts(warehouse, *_mart_inputs(warehouse, strict, staged))


def update_models(
    warehouse: Warehouse, incremental: bool, staged: StagedFeeds | None = None
) -> None:
    """Update all models from the raw tables, incrementally or with :func:`rebuild_models`."""
    if incremental:
        refresh_models(warehouse)
        register_views(warehouse)
    else:
        rebuild_models(warehouse, staged=staged)


def rebuild_and_report(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Rebuild as :func:`rebuild_models` does and return row and market counts per model.

    The staged rows are materialized for counting, which is cheaper than parsing the history again.
    """
    markets, events = materialize_all(*_mart_inputs(warehouse, strict))
    _store_marts(warehouse, markets, events)

    details, by_category, by_bucket = map(warehouse.spark.table, marts.MARTS)
    row_count = count("*")
    staging_metadata = {"layer": "staging", "materialized": "view"}
    mart_metadata = {"layer": "marts", "materialized": "table"}
    models = [
        (EVENTS.staging_view, staging_metadata, events, lit(None).cast("bigint")),
        (MARKETS.staging_view, staging_metadata, markets, row_count),
        (
            marts.CALIBRATION,
            mart_metadata,
            by_category,
            zeroifnull(F.sum("total_markets")),
        ),
        (marts.BUCKETS, mart_metadata, by_bucket, zeroifnull(F.sum("num_markets"))),
        (marts.DETAILS, mart_metadata, details, row_count),
    ]
    return union_all(
        df.agg(
            *alias_columns(
                {
                    "model": name,
                    **metadata,
                    "row_count": row_count,
                    "markets": market_count,
                }
            )
        )
        for name, metadata, df, market_count in models
    )


def rebuild_checked(warehouse: Warehouse) -> None:
    """Build the marts from the staged rows that pass all error-level tests, quarantining the rest.

    Rows with only warnings are kept. A quarantined row is never replaced by an older version, and
    the markets of a quarantined event fall back to the ticker patterns.
    """
    flagged = stage_and_flag_models(
        warehouse.raw(EVENTS), warehouse.raw(MARKETS), marts.MART_INPUTS
    )
    flagged = {**flagged, MARKETS: materialize(flagged[MARKETS])}
    quarantined = {
        feed: df.filter(~passes_error_tests(feed)) for feed, df in flagged.items()
    }
    warehouse.table(QUARANTINED_ROWS).replace(failing_rows(quarantined, with_row=True))
    valid = {feed: df.filter(passes_error_tests(feed)) for feed, df in flagged.items()}
    _store_marts(warehouse, valid[MARKETS], valid[EVENTS], marts.CHECKED_LABEL)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two staging views and the three marts, and report on each."""
    return rebuild_and_report(Warehouse.scratch(spark, data_dir))


def checked_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from rows that pass the error-level tests and return the category mart."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_checked(warehouse)
    return marts.read_mart(warehouse, marts.CALIBRATION)
