"""Staging: parse raw JSON into typed columns and deduplicate to the latest version per ticker.

Parsing dominates the cost of every job here, so only the columns a caller requests are parsed.
Narrow projections are parsed together with the key. Wide projections would double the data each
task sorts, so they are parsed after deduplication. Superseded versions are never cast.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    col,
    expr,
    format_string,
    lit,
    size,
    to_json,
)

from truecurve.functions.conversions import convert, parsed_type
from truecurve.functions.documents import (
    DOCUMENT,
    Projections,
    document_projections,
    escape_numbers,
    apply_projections,
    apply_projections_sql,
    unescape_numbers,
)
from truecurve.operators.frames import union_all
from truecurve.operators.versions import latest_per_key
from truecurve.schemas import EVENTS, FEEDS, FLAG, MARKETS, RAW_SCHEMA, TEXT, Feed
from truecurve.sources.data_folder import read_table
from truecurve.sources.inputs import read_raw
from truecurve.sources.tables import KeyedTable
from truecurve.sources.warehouse import Warehouse

# All rows in a load share the same timestamp and batch ID. Ties are broken by fetch order for an
# extract's documents, then by the raw JSON, so deduplication is deterministic.
VERSION_ORDER = ("ingested_at", "batch_id", "fetch_order", "raw_json")
LOAD_METADATA_COLUMNS = ("ingested_at", "batch_id")

# Up to this many parsed columns add little sort overhead on top of the raw JSON.
_NARROW_COLUMN_LIMIT = 8

_TIE_BREAKING_TEXT = "if(fetch_order IS NULL, raw_json, null)"
_SERIALIZED_DOUBLE_PATTERN = r'\A(?:-?\d+\.\d|"-?Infinity|[\[{].*(?:\d\.\d|Infinity))'

Columns = Iterable[str] | None


def staged_columns(feed: Feed, columns: Columns) -> list[str]:
    """Return the key and requested columns in schema order, or all if ``columns`` is None."""
    if columns is None:
        return list(feed.columns)
    requested = {feed.key, *columns}
    if unknown := requested - set(feed.columns):
        raise ValueError(f"{feed.name} have no column {', '.join(sorted(unknown))}")
    return [column for column in feed.columns if column in requested]


def unconvertible_values(feed: Feed, columns: Iterable[str]) -> Column:
    """Build an array with (``field_name``, ``bad_value``) for each failed cast, null otherwise."""
    failures = (
        f"""CASE WHEN {convert(name, feed.columns[name])} IS NULL AND string({name}) IS NOT NULL
            THEN struct('{name}' AS field_name, string({name}) AS bad_value)
        END"""
        for name in columns
    )
    return array(*map(expr, failures))


def _maybe_coerced_to_double(field_expr: str, column_type: str) -> str:
    """Build a SQL predicate for whether parsing may have altered a numeric literal in a field."""
    if parsed_type(column_type) == "string":
        prefilter = f"contains({field_expr}, '.') OR contains({field_expr}, 'Infinity')"
        return f"({prefilter}) AND {field_expr} RLIKE r'{_SERIALIZED_DOUBLE_PATTERN}'"
    # Any scalar number casts to a boolean, so for flags only nested numbers are ever reported.
    schema_pattern = "%<%DOUBLE%" if column_type == FLAG else "%DOUBLE%"
    return f"schema_of_variant({field_expr}) LIKE '{schema_pattern}'"


def _preserve_number_literals(fields: dict[str, str], parsed_expr: str) -> str:
    """Build SQL that reparses a document only if a numeric literal may have been altered.

    The fallback is wrapped in a lambda, which Spark interprets, so it adds nothing to the generated
    code path used by all other documents.
    """
    coercion_checks = {
        name: _maybe_coerced_to_double(f"{parsed_expr}.{name}", fields[name])
        for name in fields
    }
    string_schema = ", ".join(f"{name} string" for name in fields)
    restored_fields = ", ".join(f"""'{name}', if(
            written IS NOT NULL AND {coercion_checks[name]},
            CAST({unescape_numbers(f"written.{name}")} AS {parsed_type(data_type)}),
            {parsed_expr}.{name}
        )""" for name, data_type in fields.items())
    reparsed_expr = f"from_json({escape_numbers('raw_json')}, '{string_schema}')"
    return f"""if(
        {" OR ".join(coercion_checks.values())},
        transform(array({reparsed_expr}), written -> named_struct('_seal', string(null), {restored_fields}))[0],
        {parsed_expr}
    )"""


def _parse_projections(
    feed: Feed,
    columns: list[str],
    fetch_order_expr: str,
    raw_json_expr: str,
    passthrough: Iterable[str] = (),
) -> Projections:
    fields = {feed.field_of(column): feed.columns[column] for column in columns}
    struct_fields = ", ".join(
        f"{name}: {parsed_type(data_type)}" for name, data_type in fields.items()
    )
    value_exprs = [
        f"{DOCUMENT}.{feed.field_of(column)} AS {column}" for column in columns
    ]
    order_exprs = [
        *LOAD_METADATA_COLUMNS,
        f"{fetch_order_expr} AS fetch_order",
        f"{raw_json_expr} AS raw_json",
    ]
    return [
        *document_projections(
            "raw_json",
            f"struct<{struct_fields}>",
            partial(_preserve_number_literals, fields),
        ),
        [*passthrough, *value_exprs, *order_exprs],
    ]


def _keyed_parse_projections(feed: Feed, columns: Iterable[str]) -> Projections:
    """Build the projections that parse documents whose key has already been extracted."""
    non_key_columns = [column for column in columns if column != feed.key]
    return _parse_projections(
        feed, non_key_columns, "fetch_order", _TIE_BREAKING_TEXT, [feed.key]
    )


def _parse(
    raw_df: DataFrame, feed: Feed, columns: list[str], raw_json_expr: str
) -> DataFrame:
    fetch_order_expr = (
        "fetch_order" if "fetch_order" in raw_df.columns else "bigint(null)"
    )
    return apply_projections(
        raw_df, _parse_projections(feed, columns, fetch_order_expr, raw_json_expr)
    )


def with_ticker_key(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract the ticker key of each raw row, keeping the full raw JSON."""
    return _parse(raw_df, feed, [feed.key], "raw_json")


def parse_versions(
    raw_df: DataFrame, feed: Feed, columns: Columns = None, strict: bool = False
) -> DataFrame:
    """Parse batch or streaming raw rows into uncast ``columns`` plus ``VERSION_ORDER``.

    The raw JSON is most of a row's size and is only a tiebreaker, so it is set to null for rows
    with a ``fetch_order``. With ``strict``, any value that cannot be cast fails the query.
    """
    columns = staged_columns(feed, columns)
    parsed_df = _parse(raw_df, feed, columns, _TIE_BREAKING_TEXT)
    if strict and (non_text_columns := [c for c in columns if feed.columns[c] != TEXT]):
        failures = array_compact(unconvertible_values(feed, non_text_columns))
        error_template = f"unconvertible value in {feed.raw_table}, batch %s: %s"
        error_message = format_string(error_template, "batch_id", to_json(failures))
        parsed_df = parsed_df.filter(
            assert_true(size(failures) == 0, error_message).isNull()
        )
    return parsed_df


def cast_columns(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast parsed columns to the feed's types. Values that cannot be cast become null."""
    types = {name: feed.columns.get(name, TEXT) for name in parsed_df.columns}
    return parsed_df.selectExpr(
        *(f"{convert(name, data_type)} AS {name}" for name, data_type in types.items())
    )


def typed_versions(raw_df: DataFrame, feed: Feed, columns: Columns = None) -> DataFrame:
    """Parse batch or streaming raw rows into typed ``columns`` plus ``VERSION_ORDER``."""
    return cast_columns(parse_versions(raw_df, feed, columns), feed)


def latest_versions(
    raw_df: DataFrame, feed: Feed, columns: Columns = None, strict: bool = False
) -> DataFrame:
    """Return the latest typed version of each ticker, with its ``VERSION_ORDER`` columns.

    ``strict`` also validates superseded versions, so it has to parse before deduplicating.
    """
    columns = staged_columns(feed, columns)
    if strict or len(columns) <= _NARROW_COLUMN_LIMIT:
        parsed_df = parse_versions(raw_df, feed, columns, strict)
        return cast_columns(latest_per_key(parsed_df, [feed.key], VERSION_ORDER), feed)
    latest_df = latest_per_key(with_ticker_key(raw_df, feed), [feed.key], VERSION_ORDER)
    return cast_columns(
        apply_projections(latest_df, _keyed_parse_projections(feed, columns)), feed
    )


def stage_feed(
    raw_df: DataFrame, feed: Feed, columns: Columns = None, strict: bool = False
) -> DataFrame:
    """Build a feed's staging model: one row per ticker, treating all null tickers as one key.

    The latest version is kept as is, regardless of status; nulls are not filled from older ones.
    """
    return latest_versions(raw_df, feed, columns, strict).drop(
        "fetch_order", "raw_json"
    )


def snapshots(raw_df: DataFrame, feed: Feed, columns: Columns = None) -> DataFrame:
    """Return the latest version per ticker and load timestamp, excluding null tickers."""
    versions = typed_versions(raw_df, feed, columns).filter(col(feed.key).isNotNull())
    latest_df = latest_per_key(versions, [feed.key, "ingested_at"], VERSION_ORDER[1:])
    return latest_df.drop(*VERSION_ORDER[1:])


def ticker_versions(raw_events: DataFrame, raw_markets: DataFrame) -> DataFrame:
    """Union the raw rows of both feeds, adding ``feed`` and ``ticker`` columns."""
    return union_all(
        with_ticker_key(raw_df, feed)
        .withColumnRenamed(feed.key, "ticker")
        .withColumn("feed", lit(feed.name))
        for feed, raw_df in zip(FEEDS, (raw_events, raw_markets))
    )


def staging_sql(raw_table: str, feed: Feed) -> str:
    """Return the SQL equivalent of :func:`stage_feed`, for use in a persistent view.

    ``raw_table`` must have a ``fetch_order`` column.
    """
    keyed_sql = apply_projections_sql(
        raw_table, _parse_projections(feed, [feed.key], "fetch_order", "raw_json")
    )
    order_by = ", ".join(f"{column} DESC" for column in VERSION_ORDER)
    row_number_expr = f"row_number() OVER (PARTITION BY {feed.key} ORDER BY {order_by})"
    latest_sql = f"(SELECT * FROM (SELECT *, {row_number_expr} AS recency FROM {keyed_sql}) WHERE recency = 1)"
    parsed_sql = apply_projections_sql(
        latest_sql, _keyed_parse_projections(feed, feed.columns)
    )
    cast_exprs = [
        f"{convert(name, data_type)} AS {name}"
        for name, data_type in feed.columns.items()
    ]
    return (
        f"SELECT {', '.join([*cast_exprs, *LOAD_METADATA_COLUMNS])} FROM {parsed_sql}"
    )


def latest_table(warehouse: Warehouse, feed: Feed) -> KeyedTable:
    """Return a feed's latest-version table: staged columns plus raw JSON to break merge ties."""
    columns = ", ".join(
        f"{name} {data_type}" for name, data_type in feed.columns.items()
    )
    schema = f"{columns}, {RAW_SCHEMA}, fetch_order bigint"
    return warehouse.keyed_table(f"latest_{feed.name}", feed.key, schema)


def current_staging(
    warehouse: Warehouse, feed: Feed, columns: Columns = None
) -> DataFrame:
    """Return a feed's staging model, skipping parsing if the last refresh covers every load."""
    if feed not in FEEDS or warehouse.refreshed_state() != warehouse.raw_state():
        return stage_feed(warehouse.raw(feed), feed, columns)
    return (
        latest_table(warehouse, feed)
        .read()
        .select(*staged_columns(feed, columns), *LOAD_METADATA_COLUMNS)
    )


def read_staged(
    spark: SparkSession, data_dir: str, feed: Feed, columns: Columns = None
) -> DataFrame:
    """Read a feed's staging model from a data directory or a warehouse."""
    if warehouse := Warehouse.find(spark, data_dir):
        return current_staging(warehouse, feed, columns)
    return stage_feed(read_table(spark, data_dir, feed.raw_table), feed, columns)


def _staging_view(
    spark: SparkSession, data_dir: str, feed: Feed, strict: bool
) -> DataFrame:
    if strict:
        staged = stage_feed(read_raw(spark, data_dir, feed), feed, strict=True)
    else:
        staged = read_staged(spark, data_dir, feed)
    staged.createOrReplaceTempView(feed.staging_view)
    return staged


def stg_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each event's latest version (11 typed columns) and register view ``stg_events``."""
    return _staging_view(spark, data_dir, EVENTS, strict)


def stg_markets(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each market's latest version (27 typed columns) and register view ``stg_markets``."""
    return _staging_view(spark, data_dir, MARKETS, strict)
