"""Helpers for building small test tables and comparing results."""

import itertools
import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from truecurve import cross_checks
from truecurve.models.marts import market_details
from truecurve.models.staging import stage_feed
from truecurve.schemas import EVENTS, INPUT_SCHEMAS, MARKETS, RAW_SCHEMA
from truecurve.sources.folders import CommitLog

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

START = datetime(2025, 1, 1, 6)


def day(days, **offset):
    """Return the load timestamp ``days`` days after ``START``, plus an optional offset."""
    return START + timedelta(days=days, **offset)


def make_arrow_table(schema, rows):
    fields = [column.split() for column in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table(
        {n: pa.array(c, _ARROW_TYPES[dtype]) for (n, dtype), c in zip(fields, columns)}
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_input_df(spark, table, rows):
    return make_df(spark, INPUT_SCHEMAS[table], rows)


def make_raw_df(spark, rows):
    return make_df(spark, RAW_SCHEMA, rows)


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def raw_row(document, at=START, batch=None):
    text = document if isinstance(document, str) else json.dumps(document)
    return (at, batch or at.isoformat(), text)


def market_document(ticker, price=50, result="yes", **fields):
    """Build a market document that by default is scorable and passes every error-level test."""
    defaults = {
        "event_ticker": "EV",
        "status": "settled",
        "close_time": "2024-12-31T12:00:00Z",
    }
    return {
        "ticker": ticker,
        "last_price": price,
        "result": result,
        **defaults,
        **fields,
    }


def event_document(ticker, category="Politics", **fields):
    return {
        "event_ticker": ticker,
        "category": category,
        "series_ticker": "S",
        "title": "T",
        **fields,
    }


def market(ticker, price=50, result="yes", at=START, **fields):
    return raw_row(market_document(ticker, price, result, **fields), at)


def event(ticker, category="Politics", at=START, **fields):
    return raw_row(event_document(ticker, category, **fields), at)


def make_staged_dfs(spark, markets, events=()):
    return stage_feed(make_raw_df(spark, markets), MARKETS), stage_feed(
        make_raw_df(spark, events), EVENTS
    )


def make_market_details(spark, markets, events=(), carry=()):
    return market_details(*make_staged_dfs(spark, markets, events), carry)


def collect_dicts(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys):
    """Collect a DataFrame into a mapping from key to row, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def values(df, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row[column] for column in columns) for row in collect_dicts(df)]
    return [row[0] if len(columns) == 1 else row for row in sorted(rows, key=_sort_key)]


def run_reference_sql(name, data_dir):
    """Run the reference query ``name`` against ``data_dir`` in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            conn.read_parquet(files).create_view(table)
        return conn.sql(cross_checks.build_query(name)).to_arrow_table().to_pylist()


def _sort_key(row):
    exact_key = [(v is not None, v) for v in row if not isinstance(v, float)]
    return exact_key, [round(v, 6) for v in row if isinstance(v, float)]


def _normalize_row(row):
    """Canonicalize extracted JSON documents, which may differ in whitespace and field order."""
    if "document" in row:
        return {
            **row,
            "document": json.dumps(
                json.loads(row["document"], parse_int=float), sort_keys=True
            ),
        }
    return row


def assert_same_rows(actual, expected):
    """Assert that two lists of dictionaries match, ignoring row order and float rounding error."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        c for row in actual for c, value in row.items() if isinstance(value, float)
    }

    def row_sort_key(row):
        exact_key = [
            (v is not None, v) for c, v in row.items() if c not in float_columns
        ]
        return exact_key, [round(row[c] or 0, 6) for c in sorted(float_columns)]

    for actual_row, expected_row in zip(
        *(
            sorted(map(_normalize_row, rows), key=row_sort_key)
            for rows in (actual, expected)
        )
    ):
        for column, value in actual_row.items():
            if column in float_columns and None not in (value, expected_row[column]):
                matches = math.isclose(
                    value, expected_row[column], rel_tol=1e-9, abs_tol=1e-12
                )
            else:
                matches = value == expected_row[column]
            assert matches, f"{column}: {actual_row} is not {expected_row}"


class Crash(Exception):
    """Raised to simulate a job crash."""


def crash_at_commit(monkeypatch, n):
    """Raise ``Crash`` on the ``n``-th write from now, after it writes data but before it commits."""
    original_commit = CommitLog.commit
    call_counter = itertools.count(1)

    @contextmanager
    def commit(self, *args, **kwargs):
        with original_commit(self, *args, **kwargs) as pending_commit:
            yield pending_commit
            if next(call_counter) == n:
                raise Crash

    monkeypatch.setattr(CommitLog, "commit", commit)
