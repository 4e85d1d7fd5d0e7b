"""Reports computed from the persisted per-market mart.

The standalone jobs with the same names each parse a data directory's full history. These reports
read only the columns they need from the mart, so running many of them costs less than one build.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from truecurve.analytics import (
    accuracy,
    breakdowns,
    comparisons,
    distributions,
    prices,
    sampling,
)
from truecurve.learning import recalibration, series_effects
from truecurve.models import marts
from truecurve.models.staging import current_staging
from truecurve.operators.joins import lookup
from truecurve.schemas import MARKETS
from truecurve.session import run_concurrently, materialize_table
from truecurve.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """A transformation of the per-market mart and the extra staging columns it requires."""

    compute: Callable[[DataFrame], DataFrame]
    carry: tuple[str, ...] = ()


REPORTS = {
    "brier_decomposition": Report(accuracy.decompose_brier),
    "bucket_confidence_intervals": Report(accuracy.wilson_intervals),
    "calibration_bias_test": Report(accuracy.measure_bias),
    "forecast_discrimination": Report(accuracy.measure_discrimination),
    "calibration_by_volume": Report(breakdowns.by_volume_tier),
    "calibration_by_lifetime": Report(breakdowns.by_lifetime, ("open_time",)),
    "rolling_calibration": Report(breakdowns.by_closing_day),
    "calibration_cube": Report(breakdowns.cube_of),
    "series_leaderboard": Report(breakdowns.rank_series, ("series_ticker",)),
    "biggest_upsets": Report(breakdowns.find_upsets),
    "event_weighted_calibration": Report(comparisons.weigh_events_equally),
    "mix_adjusted_category_scores": Report(comparisons.adjust_for_price_mix),
    "price_source_comparison": Report(
        prices.compare_price_sources, prices.PRICE_SOURCES
    ),
    "longshot_returns": Report(prices.returns_by_price),
    "approx_brier_quantiles": Report(distributions.brier_quantiles),
    "equal_count_calibration_bins": Report(distributions.equal_count_bins),
    "bootstrap_brier_interval": Report(sampling.bootstrap_means),
    "stratified_market_sample": Report(sampling.sample_strata),
    "logistic_recalibration": Report(recalibration.fit_logistic),
    "isotonic_recalibration": Report(recalibration.fit_isotonic),
    "walk_forward_recalibration": Report(recalibration.backtest_corrections),
    "series_bias_effects": Report(
        series_effects.fit_series_effects, ("series_ticker",)
    ),
}


def read_stored_details(
    warehouse: Warehouse, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the per-market mart and join ``extra_columns`` from staging. The mart must exist."""
    table = marts.details_table(warehouse)
    if not table.commits():
        raise FileNotFoundError(f"the marts have not been built in {warehouse.root}")
    if not extra_columns:
        return table.read()
    staged = current_staging(warehouse, MARKETS, extra_columns).select(
        MARKETS.key, *extra_columns
    )
    return materialize_table(
        lookup(table.read(), staged, [MARKETS.key], nulls_match=True)
    )


def store_reports(warehouse: Warehouse, names: Sequence[str]) -> dict[str, DataFrame]:
    """Compute the named reports, overwrite their warehouse tables and return them by name."""
    extra_columns = {column for name in names for column in REPORTS[name].carry}
    details = read_stored_details(warehouse, sorted(extra_columns))

    def write_report(name: str) -> DataFrame:
        return warehouse.table(name).replace(REPORTS[name].compute(details))

    return dict(
        zip(
            names,
            run_concurrently(
                warehouse.spark, *(partial(write_report, n) for n in names)
            ),
        )
    )
