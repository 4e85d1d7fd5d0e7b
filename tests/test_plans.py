"""Test the query plan properties that determine performance at scale."""

import re

import pytest

from truecurve.analytics.sketches import count_tickers, build_monthly_sketches
from truecurve.models import marts
from truecurve.quality.raw_audits import cast_failures, load_gaps
from truecurve.schemas import MARKETS
from truecurve.sources.inputs import read_raw


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_calibration_curve_parses_each_feed_once_and_reduces_before_shuffle(
    spark, messy_dir, plan_of
):
    plan = plan_of(marts.calibration_curve(marts.read_details(spark, messy_dir)))
    numeric_reparse_count = plan.count("transform(array(from_json(")
    assert (
        plan.count("from_json(") - numeric_reparse_count == 2 == numeric_reparse_count
    )
    assert len(re.findall(r"WindowGroupLimit.*Partial", plan)) == 2
    assert "partial_sum" in plan
    assert "liquidity" not in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_cast_failures_casts_each_value_once(spark, messy_dir, plan_of):
    plan_lines = plan_of(cast_failures(spark, messy_dir)).splitlines()
    assert (
        sum("regexp_extract" in line and "open_time" in line for line in plan_lines)
        == 1
    )


def test_load_gaps_does_not_read_raw_json(spark, messy_dir, plan_of):
    assert "raw_json" not in plan_of(load_gaps(spark, messy_dir))


def test_partial_aggregates_are_not_merged_in_single_partition(
    spark, messy_dir, plan_of
):
    raw_df = read_raw(spark, messy_dir, MARKETS)
    count_plan = plan_of(count_tickers(raw_df))
    sketch_plan = plan_of(build_monthly_sketches(raw_df))
    assert (
        "partial_count" in count_plan
        and "SinglePartition" not in count_plan + sketch_plan
    )
    assert re.search(r"hashpartitioning\(.*merge_group", sketch_plan)
