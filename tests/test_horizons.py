"""Test scoring by horizon: tie-breaking between versions in a load, and shuffle size."""

import json
import random
from pathlib import Path

import pytest

from tests.support import day, event, market_document, make_raw_df, values
from truecurve.analytics.prices import score_by_horizon
from truecurve.models.staging import stage_feed
from truecurve.schemas import EVENTS, RAW_SCHEMA


def make_market_version(
    ticker, price, at=day(1), batch="a", fetch_order=None, **overrides
):
    """Build a raw market row. By default it closes on day 40 and its event ticker is `ticker`."""
    fields = {"event_ticker": ticker, "close_time": day(40).isoformat(), **overrides}
    return at, batch, json.dumps(market_document(ticker, price, **fields)), fetch_order


def make_partitioned_df(spark, rows, num_partitions):
    rdd = spark.sparkContext.parallelize(rows, num_partitions)
    return spark.createDataFrame(rdd, f"{RAW_SCHEMA}, fetch_order bigint")


def shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle data file in Spark's local directories."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    paths = (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    )
    return {path: spark._jvm.java.io.File(str(path)).length() for path in paths}


@pytest.mark.parametrize("tasks, copies", [(1, 1), (22, 1), (3, 2)])
def test_ties_and_invalid_rows_resolve_independently_of_partitioning(
    sliced_spark, tasks, copies
):
    early_probs = {
        "text": 0.3,
        "batch": 0.1,
        "fetched": 0.1,
        "unpriced": 0.4,
        "unstamped": 0.6,
    }
    # Synthetic data: conflicting versions in one load, null ingestion metadata and malformed JSON.
    rows = [
        make_market_version("text", 30),
        make_market_version("text", 100),
        make_market_version("batch", 10, batch="b"),
        make_market_version("batch", 90),
        make_market_version("fetched", 10, fetch_order=2),
        make_market_version("fetched", 90, fetch_order=1),
        make_market_version("fetched", 95),
        make_market_version("unpriced", None),
        make_market_version("unpriced", 40),
        make_market_version("unstamped", 60, batch=None),
        make_market_version("unstamped", 99, at=None),
        make_market_version("reopened", 50),
        make_market_version("reopened", 50, day(41), status="unknown"),
        make_market_version("reopened", 50, day(41)),
        make_market_version(None, 50),
        (day(1), "a", None, None),
        (day(1), "a", "{", None),
        *(make_market_version(ticker, 100, day(41)) for ticker in early_probs),
    ]
    events_df = stage_feed(
        make_raw_df(sliced_spark, [event(name, name) for name in early_probs]), EVENTS
    )
    scores_df = score_by_horizon(
        make_partitioned_df(sliced_spark, rows * copies, tasks), events_df, [40, 39]
    )
    actual = values(scores_df, "category", "horizon_days", "markets", "avg_early_prob")
    assert actual == [(name, 39, 1, early_probs[name]) for name in sorted(early_probs)]


def test_raw_json_is_shuffled_only_for_cross_partition_ties(spark):
    # Synthetic data: random hex titles keep shuffle compression from hiding the payload size.
    rows = [
        make_market_version(
            f"M{(n + 1) // 2}", n % 90, title=random.Random(n).randbytes(5000).hex()
        )
        for n in range(200)
    ]
    sizes_before = shuffle_file_sizes(spark)
    scores_df = score_by_horizon(
        make_partitioned_df(spark, rows, 2), stage_feed(make_raw_df(spark, []), EVENTS)
    )
    assert values(scores_df, "markets") == [101] * 3
    shuffle_bytes = sum(
        size
        for path, size in shuffle_file_sizes(spark).items()
        if path not in sizes_before
    )
    assert 0 < shuffle_bytes < sum(len(raw_json) for _, _, raw_json, _ in rows) / 10
