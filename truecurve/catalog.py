"""Job registry. Each job takes a SparkSession and the path to a data directory or warehouse.

Jobs never modify their inputs. Jobs that write tables use a new scratch warehouse.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from truecurve.analytics import (
    accuracy,
    breakdowns,
    comparisons,
    distributions,
    exclusive_events,
    market_terms,
    prices,
    sampling,
    sketches,
    ticker_rules,
)
from truecurve.ingest import files, pages, state
from truecurve.learning import (
    event_category,
    outcome_forecast,
    recalibration,
    series_effects,
    topics,
)
from truecurve.models import export, history, incremental, marts, staging
from truecurve.plans import build, daily, ingest, published, repairs
from truecurve.quality import column_tests, market_audits, raw_audits
from truecurve.streaming import live_marts, monitors, raw_load

Job = Callable[[SparkSession, str], DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    daily.daily_run,
    ingest.incremental_ingest,
    build.build_models,
    build.checked_mart_build,
    published.publish_marts,
    published.data_dictionary,
    repairs.backfill_run,
    repairs.withdraw_batches,
    pages.extract_closed_since,
    pages.fetch_cursor_walk,
    files.landing_file_check,
    files.load_raw_tables,
    state.advance_watermarks,
    staging.stg_markets,
    staging.stg_events,
    marts.market_categories,
    marts.mart_market_details,
    marts.mart_calibration,
    marts.mart_calibration_buckets,
    incremental.upsert_latest_markets,
    incremental.refresh_market_details,
    history.market_status_history,
    history.event_category_history,
    history.recategorized_markets,
    history.calibration_as_of_month,
    history.compact_raw_markets,
    history.result_revisions,
    export.export_details_by_month,
    column_tests.staging_test_report,
    column_tests.staging_test_failures,
    raw_audits.cast_failures,
    raw_audits.same_load_conflicts,
    raw_audits.schema_drift_profile,
    raw_audits.batch_audit,
    raw_audits.load_gaps,
    market_audits.orphan_event_backlog,
    market_audits.unsettled_refetch_list,
    market_audits.scoring_funnel,
    market_audits.market_sanity_audit,
    market_audits.dollar_price_mismatches,
    accuracy.brier_decomposition,
    accuracy.bucket_confidence_intervals,
    accuracy.calibration_bias_test,
    accuracy.forecast_discrimination,
    breakdowns.calibration_by_volume,
    breakdowns.calibration_by_lifetime,
    breakdowns.rolling_calibration,
    breakdowns.calibration_cube,
    breakdowns.series_leaderboard,
    breakdowns.biggest_upsets,
    comparisons.event_weighted_calibration,
    comparisons.mix_adjusted_category_scores,
    market_terms.strike_ladder_consistency,
    market_terms.combo_calibration_by_legs,
    prices.calibration_by_horizon,
    prices.price_source_comparison,
    prices.longshot_returns,
    prices.price_change_autocorrelation,
    exclusive_events.exclusive_event_scores,
    exclusive_events.overround_removal,
    distributions.settlement_lag,
    distributions.approx_brier_quantiles,
    distributions.equal_count_calibration_bins,
    ticker_rules.ticker_rule_agreement,
    ticker_rules.ticker_pattern_hits,
    ticker_rules.series_category_fill,
    sketches.approx_distinct_tickers,
    sketches.dominant_events_and_series,
    sampling.bootstrap_brier_interval,
    sampling.stratified_market_sample,
    recalibration.logistic_recalibration,
    recalibration.isotonic_recalibration,
    recalibration.recalibrated_open_prices,
    recalibration.walk_forward_recalibration,
    series_effects.series_bias_effects,
    outcome_forecast.learned_outcome_forecast,
    event_category.learned_event_category,
    topics.other_category_topics,
    raw_load.stream_raw_load,
    monitors.stream_latest_markets,
    monitors.stream_daily_load_quality,
    monitors.stream_first_settlements,
    monitors.stream_late_events,
    live_marts.stream_calibration_buckets,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
