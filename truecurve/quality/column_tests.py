"""Declarative column tests for the staging models, evaluated in a single pass per model."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    to_json,
    when,
)

from truecurve.models.staging import stage_feed
from truecurve.operators.frames import explode_records, alias_columns, union_all
from truecurve.operators.joins import lookup
from truecurve.schemas import (
    EVENT_CATEGORIES,
    EVENTS,
    MARKET_STATUSES,
    MARKETS,
    RESULTS,
    Feed,
)
from truecurve.session import materialize
from truecurve.sources.inputs import read_raw
from truecurve.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ERROR, WARN = "error", "warn"
TEST_FAILURES = "test_failures"


@dataclass(frozen=True)
class ColumnTest:
    """A data quality test on a single column. Null values fail only the ``not_null`` test."""

    feed: Feed
    column: str
    name: str
    severity: str = ERROR
    accepted: Sequence[str] = ()

    @property
    def flag(self) -> str:
        """Name of the boolean column that flags failing rows."""
        return f"fails_{self.name}_{self.column}"

    @property
    def labels(self) -> dict[str, str]:
        return {
            "model": self.feed.staging_view,
            "column_name": self.column,
            "test_name": self.name,
        }

    def fails(self) -> Column:
        value = col(self.column)
        match self.name:
            case "not_null":
                return value.isNull()
            case "accepted_values":
                return value.isNotNull() & ~value.isin(*self.accepted)
            case "unique":
                # Staged rows are already partitioned and sorted by key, so this adds no shuffle.
                return value.isNotNull() & (
                    count("*").over(Window.partitionBy(value)) > 1
                )
            case "relationships":
                return value.isNotNull() & col("has_event").isNull()
        raise ValueError(f"unknown test {self.name}")


# last_price is deliberately untested, because a market that never traded has no price.
COLUMN_TESTS = (
    ColumnTest(EVENTS, "event_ticker", "unique"),
    ColumnTest(EVENTS, "event_ticker", "not_null"),
    ColumnTest(EVENTS, "series_ticker", "not_null"),
    ColumnTest(EVENTS, "category", "not_null"),
    ColumnTest(EVENTS, "category", "accepted_values", WARN, EVENT_CATEGORIES),
    ColumnTest(EVENTS, "title", "not_null"),
    ColumnTest(MARKETS, "market_ticker", "unique"),
    ColumnTest(MARKETS, "market_ticker", "not_null"),
    ColumnTest(MARKETS, "event_ticker", "not_null"),
    ColumnTest(MARKETS, "event_ticker", "relationships", WARN),
    ColumnTest(MARKETS, "status", "not_null"),
    ColumnTest(MARKETS, "status", "accepted_values", ERROR, MARKET_STATUSES),
    ColumnTest(MARKETS, "result", "accepted_values", WARN, RESULTS),
    ColumnTest(MARKETS, "close_time", "not_null"),
)

TestedModels = Mapping[Feed, DataFrame]


@dataclass(frozen=True)
class ColumnTestResults:
    """Results of a test run. Warnings do not affect ``passed``."""

    report: DataFrame
    passed: bool


def _tests_for_feed(feed: Feed) -> list[ColumnTest]:
    return [test for test in COLUMN_TESTS if test.feed is feed]


def flag_events(events: DataFrame) -> DataFrame:
    """Add one failure flag column per test to the staged events."""
    return events.withColumns(
        {test.flag: test.fails() for test in _tests_for_feed(EVENTS)}
    )


def flag_markets(markets: DataFrame, events: DataFrame) -> DataFrame:
    """Add one failure flag column per test to the staged markets."""
    flags = {test.flag: test.fails() for test in _tests_for_feed(MARKETS)}
    fk_flags = {
        t.flag: flags.pop(t.flag)
        for t in _tests_for_feed(MARKETS)
        if t.name == "relationships"
    }
    event_keys = events.select("event_ticker", lit(True).alias("has_event")).distinct()
    joined = lookup(markets.withColumns(flags), event_keys, ["event_ticker"])
    return joined.withColumns(fk_flags).drop("has_event")


def stage_and_flag_models(
    raw_events: DataFrame, raw_markets: DataFrame, market_columns: Sequence[str] = ()
) -> TestedModels:
    """Stage the tested columns of both feeds, plus ``market_columns``, and flag failing rows."""
    events = stage_feed(
        raw_events, EVENTS, [test.column for test in _tests_for_feed(EVENTS)]
    )
    columns = [*market_columns, *(test.column for test in _tests_for_feed(MARKETS))]
    flagged_events = materialize(flag_events(events))
    flagged_markets = flag_markets(
        stage_feed(raw_markets, MARKETS, columns), flagged_events
    )
    return {EVENTS: flagged_events, MARKETS: flagged_markets}


def passes_error_tests(feed: Feed) -> Column:
    """Return a predicate for flagged rows of ``feed`` that pass every error-severity test."""
    return ~greatest(
        *(test.flag for test in _tests_for_feed(feed) if test.severity == ERROR)
    )


def count_failures(flagged_models: TestedModels) -> DataFrame:
    """Return one row per test with its failing row count and verdict."""
    reports = []
    for feed, model in flagged_models.items():
        tests = _tests_for_feed(feed)
        counts = model.agg(*(count_if(test.flag).alias(test.flag) for test in tests))
        records = (
            {**t.labels, "severity": t.severity, "failing_rows": col(t.flag)}
            for t in tests
        )
        reports.append(counts.select(explode_records(records)))
    verdict = when(col("failing_rows") == 0, "pass").otherwise(col("severity"))
    return union_all(reports).withColumn("verdict", verdict)


def failing_rows(flagged_models: TestedModels, with_row: bool = False) -> DataFrame:
    """Return one row per staged row and failed test. ``with_row`` adds the staged row as JSON."""
    failures = []
    for feed, model in flagged_models.items():
        tests = _tests_for_feed(feed)
        row_json = to_json(
            struct(*(c for c in model.columns if not c.startswith("fails_")))
        )
        test_results = (
            {
                **test.labels,
                "ticker": col(feed.key),
                "severity": test.severity,
                "bad_value": col(test.column).cast("string"),
                "fails": col(test.flag),
            }
            for test in tests
        )
        invalid_rows = model.filter(greatest(*(test.flag for test in tests)))
        extra_columns = alias_columns({"staged_row": row_json} if with_row else {})
        failures.append(
            invalid_rows.select(
                explode_records(test_results), "batch_id", *extra_columns
            )
        )
    return union_all(failures).filter("fails").drop("fails")


def run_column_tests(
    raw_events: DataFrame, raw_markets: DataFrame
) -> ColumnTestResults:
    """Run all column tests without stopping at the first failure."""
    report = materialize(count_failures(stage_and_flag_models(raw_events, raw_markets)))
    error_count = report.filter(col("verdict") == ERROR).count()
    if error_count:
        logger.error(
            "%d of %d column tests found errors", error_count, len(COLUMN_TESTS)
        )
    return ColumnTestResults(report, passed=not error_count)


def store_failures(warehouse: Warehouse) -> DataFrame:
    """Persist the failing rows of all tests for review and return them."""
    flagged_models = stage_and_flag_models(
        warehouse.raw(EVENTS), warehouse.raw(MARKETS)
    )
    return warehouse.table(TEST_FAILURES).replace(failing_rows(flagged_models))


def staging_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count, severity and verdict of each column test."""
    raw_dfs = (read_raw(spark, data_dir, feed) for feed in (EVENTS, MARKETS))
    return run_column_tests(*raw_dfs).report


def staging_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail each test, with the invalid value and batch ID."""
    return store_failures(Warehouse.scratch(spark, data_dir))
