"""Test that the CSV export round-trips losslessly. Synthetic titles cover CSV edge cases."""

import csv
import random
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    make_market_details,
    market,
    collect_dicts,
    values,
)
from truecurve.models.export import export_details, export_whole_mart, read_export
from truecurve.models.marts import DETAIL_TYPES

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "\x00",
    "\ufeff",
]


def make_edge_case_texts():
    rng = random.Random(0)
    fragments = [text for text in EDGE_CASE_STRINGS if text] + [
        ",",
        "a",
        "é",
        "é",
        "🏆",
        " ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(400)
    ]
    return [*EDGE_CASE_STRINGS, *random_texts, "x" * 50_000]


def test_round_trip_preserves_all_values(spark, tmp_path):
    times = ["2025-03-09T02:30:00.000001", "2024-12-31", None, "1500-01-01T00:00:00"]
    markets = [
        market(
            text,
            12.3456,
            title=text,
            event_ticker=text,
            volume=10**19 + i,
            close_time=times[i % 4],
        )
        for i, text in enumerate(make_edge_case_texts())
    ]
    details = make_market_details(spark, markets)
    export_details(details, str(tmp_path))
    assert_same_rows(
        collect_dicts(read_export(spark, str(tmp_path))), collect_dicts(details)
    )


def test_python_csv_reader_parses_same_titles(spark, tmp_path):
    titles = make_edge_case_texts()
    export_details(
        make_market_details(
            spark, [market(f"M{i}", title=t) for i, t in enumerate(titles)]
        ),
        str(tmp_path),
    )
    [path] = tmp_path.glob("month=2024-12/*.csv")
    with open(path, encoding="utf-8", newline="") as file:
        rows = list(csv.DictReader(file))
    assert list(rows[0]) == list(DETAIL_TYPES)
    assert sorted(row["title"] for row in rows) == sorted(
        title or "" for title in titles
    )


def test_reexport_overwrites_only_affected_month_partition(spark, tmp_path):
    def export(**close_times):
        markets = [
            market(ticker, close_time=time) for ticker, time in close_times.items()
        ]
        export_details(make_market_details(spark, markets), str(tmp_path))

    export(A="2025-01-05", B="2025-02-05", C=None)
    export(D="2025-02-20")
    assert values(read_export(spark, str(tmp_path)), "market_ticker") == ["A", "C", "D"]
    partition_dirs = sorted(path.name for path in Path(tmp_path).glob("month=*"))
    assert partition_dirs == ["month=2025-01", "month=2025-02", "month=unknown"]


@pytest.mark.parametrize(
    "export",
    [export_whole_mart, partial(export_details, months=["2025-03", "2025-04"])],
)
def test_emptied_month_partition_is_overwritten_with_header_only(
    spark, tmp_path, export
):
    for close_time in ("2025-03-05", "2025-04-05"):
        export(
            make_market_details(spark, [market("A", close_time=close_time)]),
            str(tmp_path),
        )
    assert values(
        read_export(spark, str(tmp_path)), "market_ticker", "close_month"
    ) == [("A", 4)]
    [empty_partition_file] = tmp_path.glob("month=2025-03/*.csv")
    assert empty_partition_file.read_text().splitlines() == [",".join(DETAIL_TYPES)]
