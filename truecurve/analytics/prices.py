"""Price analytics: accuracy by horizon and price source, returns by price, and autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    make_dt_interval,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    when,
)

from truecurve.functions.scoring import (
    exact_price,
    exact_prob,
    has_valid_quotes,
    is_uncertain,
    squared,
)
from truecurve.models.marts import (
    read_details,
    read_scores,
    score_markets,
    with_category,
)
from truecurve.models.staging import (
    VERSION_ORDER,
    with_ticker_key,
    read_staged,
    typed_versions,
)
from truecurve.operators.frames import union_all
from truecurve.operators.joins import lookup, null_safe_semi_join, null_safe_anti_join
from truecurve.operators.versions import latest_per_key
from truecurve.schemas import EVENTS, MARKETS
from truecurve.session import materialize, materialize_table
from truecurve.sources.inputs import read_raw

HORIZON_DAYS = (1, 7, 30)

# Staged price columns that can be used as a forecast instead of the last price.
PRICE_SOURCES = ("previous_price", "yes_bid", "yes_ask")

_HORIZON_INPUTS = ("event_ticker", "status", "result", "last_price", "close_time")
_LOAD_KEYS = (MARKETS.key, "ingested_at")
_MAX_POSITION = 2**63 - 1


def _brier_from_cents(cents: Column) -> Column:
    return squared(cents.cast("double") / 100 - col("actual_outcome"))


def _has_multiple_values(column: Column | str) -> Column:
    return F.min(column) != F.max(column)


def _horizon_versions(raw_markets: DataFrame) -> DataFrame:
    return typed_versions(raw_markets, MARKETS, _HORIZON_INPUTS).filter(
        isnotnull(MARKETS.key)
    )


def _versions_with_scan_position(raw_markets: DataFrame) -> DataFrame:
    """Sort within partitions, drop the raw payload, and add ``task`` and ``position`` columns."""
    sort_columns = [MARKETS.key, *VERSION_ORDER, *_HORIZON_INPUTS]
    ordered = _horizon_versions(raw_markets).sortWithinPartitions(*sort_columns)
    scan_metadata = {
        "task": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return materialize(
        ordered.select(*_LOAD_KEYS, *_HORIZON_INPUTS).withColumns(scan_metadata)
    )


def _find_conflicting_loads(versions: DataFrame, split_loads: DataFrame) -> DataFrame:
    """Return the (ticker, load time) keys in ``split_loads`` that have conflicting versions."""
    candidates = null_safe_semi_join(
        versions, materialize_table(split_loads.select(*_LOAD_KEYS)), _LOAD_KEYS
    )
    flagged = candidates.groupBy(*_LOAD_KEYS).agg(
        _has_multiple_values(struct(*_HORIZON_INPUTS)).alias("disagree")
    )
    return materialize_table(flagged.filter("disagree").select(*_LOAD_KEYS))


def _break_ties_by_text(raw_markets: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return the latest version and ``known_price`` for each key in ``conflicts``."""
    load_times = materialize_table(conflicts.select("ingested_at").distinct())
    documents = with_ticker_key(
        null_safe_semi_join(raw_markets, load_times, ["ingested_at"]), MARKETS
    )
    # Each version feeds only one of the two aggregates, so its raw payload is shuffled once.
    version = struct(*VERSION_ORDER[1:], *_HORIZON_INPUTS)
    latest_priced = F.max(when(isnotnull("last_price"), version))
    latest_unpriced = F.max(when(isnull("last_price"), version))
    return materialize(
        _horizon_versions(null_safe_semi_join(documents, conflicts, _LOAD_KEYS))
        .groupBy(*_LOAD_KEYS)
        .agg(
            greatest(latest_priced, latest_unpriced).alias("last"),
            latest_priced["last_price"].alias("known_price"),
        )
        .select(
            *_LOAD_KEYS,
            *(f"last.{column}" for column in _HORIZON_INPUTS),
            "known_price",
        )
    )


def _latest_markets_and_prices(raw_markets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ticker's latest version and its latest non-null ``known_price`` per load time.

    Raw payloads are only a tiebreaker but would dominate the shuffle, so rows are sorted by them
    within each partition. Payloads are re-read only when versions with the same ticker and load
    time span multiple partitions and conflict.
    """
    versions = _versions_with_scan_position(raw_markets)
    price = max_by("last_price", when(isnotnull("last_price"), col("position")))
    loads = materialize(
        versions.groupBy(*_LOAD_KEYS).agg(
            price.alias("known_price"), _has_multiple_values("task").alias("is_split")
        )
    )
    conflicts = _find_conflicting_loads(versions, loads.filter("is_split"))
    resolved = _break_ties_by_text(raw_markets, conflicts)

    candidates = union_all(
        [versions, resolved.withColumn("position", lit(_MAX_POSITION))]
    )
    markets = latest_per_key(candidates, [MARKETS.key], ["ingested_at", "position"])
    prices = union_all([null_safe_anti_join(loads, conflicts, _LOAD_KEYS), resolved])
    return (
        markets.select(MARKETS.key, *_HORIZON_INPUTS),
        prices.filter(isnotnull("known_price")).select(*_LOAD_KEYS, "known_price"),
    )


def score_by_horizon(
    raw_markets: DataFrame, events: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Score each scorable market's price as of each horizon (days before close), by category."""
    join_keys = [MARKETS.key]
    markets, prices = _latest_markets_and_prices(raw_markets)
    final_scores = with_category(score_markets(markets), events).select(
        *join_keys, "category", "close_time", "actual_outcome", "brier_score"
    )

    def is_known_at_horizon(days: int) -> Column:
        return col("ingested_at") <= col("close_time") - make_dt_interval(lit(days))

    def get_price_at_horizon(days: int) -> Column:
        price = max_by(
            "known_price", when(is_known_at_horizon(days), col("ingested_at"))
        )
        return struct(lit(days).alias("horizon_days"), price.alias("early_price"))

    return (
        lookup(prices, final_scores, join_keys, "inner")
        .filter(is_known_at_horizon(min(horizons)))
        .groupBy(*join_keys, "category", "actual_outcome", "brier_score")
        .agg(array(*map(get_price_at_horizon, horizons)).alias("early"))
        .select("*", inline("early"))
        .filter(isnotnull("early_price"))
        .groupBy("category", "horizon_days")
        .agg(
            count("*").alias("markets"),
            avg(col("early_price").cast("double") / 100).alias("avg_early_prob"),
            avg("actual_outcome").alias("avg_actual_outcome"),
            avg(_brier_from_cents(col("early_price"))).alias("early_brier_score"),
            avg("brier_score").alias("final_brier_score"),
        )
    )


def compare_price_sources(details: DataFrame) -> DataFrame:
    """Score the last price, previous price and bid-ask midpoint for markets that have all three.

    ``details`` must include the ``PRICE_SOURCES`` columns. Crossed quotes and empty order books
    (bid 0, ask 100) are excluded because they have no meaningful midpoint.
    """
    bid, ask = col("yes_bid"), col("yes_ask")
    return (
        details.filter(has_valid_quotes() & isnotnull("previous_price"))
        .groupBy("category")
        .agg(
            count("*").alias("markets"),
            avg((ask - bid).cast("double")).alias("avg_spread"),
            avg("brier_score").alias("last_brier_score"),
            avg(_brier_from_cents(col("previous_price"))).alias("previous_brier_score"),
            avg(_brier_from_cents((bid + ask) / 2)).alias("mid_brier_score"),
        )
    )


def returns_by_price(scores: DataFrame) -> DataFrame:
    """Compute the win rate and the yes and no payout ratios per one-cent price bucket."""
    market_count = count("*")
    yes_stake = F.sum(exact_prob())
    yes_count = count_if(col("actual_outcome") == 1)
    return (
        scores.filter(is_uncertain())
        .groupBy(floor(exact_price()).cast("int").alias("price_cent"))
        .agg(
            market_count.alias("markets"),
            (yes_stake.cast("double") / market_count).alias("avg_predicted_prob"),
            (yes_count / market_count).alias("yes_rate"),
            (yes_count / yes_stake.cast("double")).alias("yes_payout_ratio"),
            (
                (market_count - yes_count) / (market_count - yes_stake).cast("double")
            ).alias("no_payout_ratio"),
        )
    )


def correlate_price_changes(raw_markets: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the lag-1 autocorrelation of daily price changes in open markets, per category.

    Each market is first deduplicated to one row per day, which bounds the window partition size.
    """
    versions = typed_versions(
        raw_markets, MARKETS, ["event_ticker", "status", "last_price"]
    )
    with_day = versions.filter(isnotnull(MARKETS.key)).withColumn(
        "day", to_date("ingested_at")
    )
    daily_snapshots = latest_per_key(with_day, [MARKETS.key, "day"], VERSION_ORDER)

    window = Window.partitionBy(MARKETS.key).orderBy("day")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price = when(col("status") == "open", col("last_price"))
    price_lag2 = lag(price, 2).over(window)
    price_lag1 = lag(price).over(window)
    change_pairs = daily_snapshots.select(
        MARKETS.key,
        last("event_ticker").over(unbounded_window).alias("event_ticker"),
        datediff("day", lag("day", 2).over(window)).alias("span"),
        (price_lag1 - price_lag2).cast("double").alias("before"),
        (price - price_lag1).cast("double").alias("after"),
    ).filter((col("span") == 2) & isnotnull("before") & isnotnull("after"))

    stddev_product = stddev_pop("before") * stddev_pop("after")
    has_variance = (F.min("before") < F.max("before")) & (
        F.min("after") < F.max("after")
    )
    correlation = when(
        has_variance, try_divide(covar_pop("before", "after"), stddev_product)
    )
    is_first_row = (
        row_number().over(Window.partitionBy(MARKETS.key).orderBy("after")) == 1
    )
    return (
        with_category(change_pairs.withColumn("opens_market", is_first_row), events)
        .groupBy("category")
        .agg(
            count("*").alias("pairs"),
            count_if("opens_market").alias("markets"),
            avg(F.abs("after")).alias("avg_abs_change"),
            correlation.alias("autocorrelation"),
        )
    )


def calibration_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast accuracy 30, 7 and 1 days before market close."""
    events = read_staged(spark, data_dir, EVENTS, ["category"])
    return score_by_horizon(read_raw(spark, data_dir, MARKETS), events)


def price_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast accuracy of the last price, previous price and bid-ask midpoint."""
    return compare_price_sources(read_details(spark, data_dir, *PRICE_SOURCES))


def longshot_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure favourite-longshot bias: whether cheap contracts return less than expensive ones."""
    return returns_by_price(read_scores(spark, data_dir))


def price_change_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test market efficiency using the autocorrelation of daily price changes."""
    events = read_staged(spark, data_dir, EVENTS, ["category"])
    return correlate_price_changes(read_raw(spark, data_dir, MARKETS), events)
