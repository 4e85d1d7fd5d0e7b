"""Test strict JSON parsing, type casting and deduplication. All documents are synthetic."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import (
    collect_by_key,
    day,
    make_df,
    market,
    make_raw_df,
    raw_row,
    collect_dicts,
    values,
)
from truecurve.functions.documents import with_json_check
from truecurve.models.staging import stage_feed, stg_events, stg_markets, typed_versions
from truecurve.quality.raw_audits import find_cast_failures, profile_fields
from truecurve.schemas import EVENTS, MARKETS

VALID_JSON_TEXTS = [
    '{"a": 1}',
    ' \t{"a": [1, {"b": null}]}\r\n',
    '{"a": 1, "a": 2}',
    '[{"a": 1, "a": 2}]',
    '{"_": {"x": 1}}',
    "{}",
    "[]",
    '"text"',
    '""',
    "-1.5e3",
    "null",
    "true",
    '{"a": "\\ud83c\\udfc6 \\u0000"}',
]
INVALID_JSON_TEXTS = [
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1},null',
    '{"a": 1}]',
    '{"a": 1}}',
    '{"a": 1},null]}',
    '"x"],"legs":["y"',
    '1,2],"legs":[3',
    '{"a": 1},{"a": 2}],"legs":[{}',
    '{"ticker":"C"},null],"x":[1',
    '{"ticker":"A"},null],"closed":true} junk',
    '{"ticker":"A"},{"_seal":"guess"}]} junk',
    '{"a": 1,}',
    "[1,]",
    "{'a': 1}",
    "{a: 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": "tab\there"}',
    '{"_": "tab\t,"b": 1}',
    '{"a": "\\x"}',
    '{"a": 1 /* note */}',
    '{"a": "cut',
    '\ufeff{"a": 1}',
    "1 2",
    "tru",
    "",
]


def stage_json_values(spark, feed, column, json_values):
    """Map each JSON literal to its staged value when used as the value of ``column``."""
    rows = [raw_row(f'{{"{column}": {text}}}', batch=text) for text in json_values]
    versions_df = typed_versions(make_raw_df(spark, rows), feed, [column])
    return {row["batch_id"]: row[column] for row in collect_dicts(versions_df)}


def test_json_check_accepts_only_single_standard_json_value(spark):
    df = make_df(
        spark,
        "text string",
        [(text,) for text in VALID_JSON_TEXTS + INVALID_JSON_TEXTS],
    )
    actual = dict(values(with_json_check(df, "text", "is_json"), "text", "is_json"))
    assert actual == dict.fromkeys(VALID_JSON_TEXTS, True) | dict.fromkeys(
        INVALID_JSON_TEXTS, False
    )


def test_non_object_payload_yields_null_fields(spark):
    payloads = [
        '{"ticker": "A"} x',
        '{"ticker":"C"},null],"x":[1',
        '{"ticker":"A"},null],"closed":true} junk',
        '[{"ticker": "A"}]',
        "{'ticker': 'A'}",
        '"{\\"ticker\\": \\"A\\"}"',
        "{}",
    ]
    versions_df = typed_versions(make_raw_df(spark, map(raw_row, payloads)), MARKETS)
    assert values(versions_df, "market_ticker") == [None] * len(payloads)


def test_field_names_match_exactly_and_last_duplicate_key_is_used(spark):
    payload = (
        '{"Ticker": "X", "ticker": "A", "ticker": "B", "strike": {"title": "nested"}}'
    )
    raw_df = make_raw_df(
        spark, [raw_row(payload), raw_row('{"ticker": 1, "ticker": "C"}')]
    )
    assert values(stage_feed(raw_df, MARKETS), "market_ticker", "title") == [
        ("B", None),
        ("C", None),
    ]
    assert collect_by_key(profile_fields(raw_df), "field_name")["ticker"]["share"] == 1


def test_string_columns(spark):
    expected = {
        '" A b "': " A b ",
        '""': "",
        '"caf\\u00e9 \\"x\\"\\n"': 'café "x"\n',
        "null": None,
        "250": "250",
        "true": "true",
        '{"z": 1, "a": [1, "é"]}': '{"z":1,"a":[1,"é"]}',
    }
    assert stage_json_values(spark, MARKETS, "title", expected) == expected


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "1234567890123456789.25",
        "12345678.5",
        "1e400",
        "-0.10",
        "1" * 60,
        "2E-400",
    ]
    expected = {text: text for text in numbers} | {'"1.50"': "1.50"}
    expected['{"z": [1e2, 7], "a 2.50": "\\" 3.50"}'] = (
        '{"z":[1e2,7],"a 2.50":"\\" 3.50"}'
    )
    assert stage_json_values(spark, MARKETS, "title", expected) == expected
    expected_decimals = {"1.2345678901234567891e19": Decimal("12345678901234567891")}
    assert (
        stage_json_values(spark, MARKETS, "volume", expected_decimals)
        == expected_decimals
    )
    raw_df = make_raw_df(
        spark, [raw_row('{"volume": 1e400, "yes_bid": [1e400], "open_time": 1e400}')]
    )
    assert values(find_cast_failures(raw_df, MARKETS), "bad_value") == [
        "1e400",
        "1e400",
        "[1e400]",
    ]


def test_decimal_columns(spark):
    convertible = {
        "56": "56",
        '"56"': "56",
        "12.34565": "12.3457",
        '"-12.34565"': "-12.3457",
        "12.345649999999999999999": "12.3456",
        "999999.99994": "999999.9999",
        "1e2": "100",
        '"1.5E-1"': "0.15",
        '"1e-999999999"': "0",
        '"5E+0000001"': "50",
        '"1234565e-5"': "12.3457",
    }
    unconvertible = [
        "null",
        "999999.99995",
        "12345678",
        "1e400",
        '"1e10000"',
        "true",
        "[1]",
        '{"a": 1}',
    ]
    unconvertible += [
        f'"{text}"'
        for text in ("", "n/a", "1,204", "+5", ".5", "5\\n", "NaN", "١٢", "1d")
    ]
    expected = {
        text: Decimal(value) for text, value in convertible.items()
    } | dict.fromkeys(unconvertible)
    assert stage_json_values(spark, MARKETS, "last_price", expected) == expected


def test_rounding_of_random_numbers_matches_python_decimal(spark):
    rng, expected = random.Random(0), {}
    for _ in range(2000):
        integer_part = rng.choice(["", "-"]) + str(
            rng.randrange(10 ** rng.randint(1, 8))
        )
        fraction = rng.choice(
            ["", "." + "".join(rng.choices("04599", k=rng.randint(1, 7)))]
        )
        exponent = rng.choice(
            ["", f"e{rng.randint(-9, 9)}", f"E+{rng.randint(0, 9):05d}"]
        )
        text = integer_part + fraction + exponent
        rounded = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        expected[text] = expected[f'"{text}"'] = (
            rounded if abs(rounded) < 10**6 else None
        )
    assert stage_json_values(spark, MARKETS, "last_price", expected) == expected


def test_high_precision_decimals_preserve_all_digits(spark):
    digits = "1234567890123456.7891"
    assert stage_json_values(spark, MARKETS, "liquidity", [digits]) == {
        digits: Decimal(digits)
    }
    expected = {"9" * 20: Decimal("9" * 20), "1" + "0" * 20: None, "2.5": Decimal(3)}
    assert stage_json_values(spark, MARKETS, "volume", expected) == expected


def test_timestamp_columns_preserve_wall_clock_time(spark):
    three_pm = datetime(2025, 3, 9, 15)
    timestamps = {
        "2025-03-09T15:00:00Z": three_pm,
        "2025-03-09T15:00:00+05:00": three_pm,
        "2025-03-09 15:00:00-0330": three_pm,
        "2025-03-09T15:00Z": three_pm,
        "2025-03-09T15:00:00.123456789Z": three_pm.replace(microsecond=123456),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        "2025-02-29",
        "2025-03-09T24:00:00",
        "2025",
        "2025-3-9",
        "2025-03-09Z",
        "15:00",
        "now",
        "",
    ]
    invalid += ["2025-03-09T15:00:00+25:00", "2025-03-09T15:00:00 UTC", " 2025-03-09"]
    expected = {
        f'"{text}"': ts for text, ts in (timestamps | dict.fromkeys(invalid)).items()
    }
    expected |= {"1741532400": None, "null": None}
    assert stage_json_values(spark, MARKETS, "close_time", expected) == expected


def test_boolean_columns(spark):
    expected = (
        dict.fromkeys(
            ["true", "1", "2", "-0.5", '"TRUE"', '"t"', '"Yes"', '"y"', '"1"'], True
        )
        | dict.fromkeys(
            ["false", "0", "0.0", "0e3", '"False"', '"F"', '"no"', '"N"', '"0"'], False
        )
        | dict.fromkeys(["null", '"2"', '"on"', '""', '" true"', "[]", "{}"])
    )
    assert stage_json_values(spark, EVENTS, "mutually_exclusive", expected) == expected


def test_deduplication_keeps_latest_version_without_merging_fields(spark):
    rows = [
        market("by time", 1, at=day(1), title="old"),
        market("by time", 2, at=day(2)),
        raw_row({"ticker": "by batch", "last_price": 2}, batch="é"),
        raw_row({"ticker": "by batch", "last_price": 9}, batch="z"),
        raw_row({"ticker": "by text", "last_price": 2}),
        raw_row({"ticker": "by text", "last_price": 10}),
        market(None, 2, at=day(1)),
        raw_row("[]"),
    ]
    latest = values(
        stage_feed(make_raw_df(spark, rows * 2), MARKETS),
        "market_ticker",
        "last_price",
        "title",
    )
    assert latest == [
        (ticker, 2, None) for ticker in (None, "by batch", "by text", "by time")
    ]


def test_strict_mode_fails_even_on_superseded_version(spark):
    valid_rows = [market("A", at=day(1), volume=None), market("B", "12.34565")]
    assert stage_feed(make_raw_df(spark, valid_rows), MARKETS, strict=True).count() == 2
    with pytest.raises(
        Exception, match=r"unconvertible value in raw_markets.*volume.*1,204"
    ):
        stage_feed(
            make_raw_df(spark, [*valid_rows, market("A", volume="1,204")]),
            MARKETS,
            strict=True,
        ).count()


def test_unknown_columns_are_rejected(spark):
    with pytest.raises(ValueError, match="no column strike"):
        stage_feed(make_raw_df(spark, []), MARKETS, ["strike"])


def test_staging_models_are_registered_as_views(spark, messy_dir):
    session = spark.newSession()
    for job, view, column_count in (
        (stg_events, "stg_events", 11),
        (stg_markets, "stg_markets", 27),
    ):
        model_df = job(session, messy_dir)
        assert len(model_df.columns) == column_count
        assert session.sql(f"SELECT * FROM {view}").count() == model_df.count()
