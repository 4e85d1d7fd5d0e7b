"""Strict JSON parsing.

Spark's JSON functions stop at the end of the first value, so they accept ``{"a": 1} junk`` as a
document. This module parses the text as the first element of a two-element array whose second is a
random sentinel. The sentinel is in second position only if the text is exactly one value, so a
single pass both validates and extracts.

Spark's JSON functions also convert some numbers to doubles. Where that would alter the output, the
numbers are escaped as delimited strings before parsing and unescaped in the result.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    left,
    lit,
    schema_of_variant,
    sha2,
    try_element_at,
    unhex,
)

from truecurve.functions.conversions import NUMBER
from truecurve.session import set_defaults

DOCUMENT = "document"

# Lists of SQL expressions, each selected from the result of the previous list.
Projections = Sequence[Sequence[str]]

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'error'
)"""

_SENTINEL = secrets.token_hex(8)
_OPEN, _CLOSE = f"{_SENTINEL}<", f">{_SENTINEL}"

# Matches everything up to the next number that is not a short integer, skipping string literals.
_UP_TO_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,38}+(?![\d.eE]))*+)'
# A variant stores a number exactly unless it has an exponent or more than 38 digits.
_VARIANT_UNSAFE_NUMBER = r"\d(?:[eE][+-]?\d++\s*+[,}\]]|[\d.]{38})"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants. They are valid JSON, and the last value is kept."""
    set_defaults(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def _parse_wrapped(json_expr: str, value_type: str) -> str:
    wrapped = (
        f"""concat('{{"wrapped":[', {json_expr}, ',{{"_seal":"{_SENTINEL}"}}]}}')"""
    )
    element_type = value_type.replace("struct<", "struct<_seal: string, ", 1)
    return f"from_json({wrapped}, 'wrapped array<{element_type}>, error string', {_STRICT_JSON_OPTIONS})"


def _extract_single_value(
    parsed: str, value_type: str, transform: Callable[[str], str] = str
) -> str:
    first = f"{parsed}.wrapped[0]"
    second = f"get({parsed}.wrapped, 1)"
    sentinel = (
        f"try_variant_get({second}, '$._seal')"
        if value_type == "variant"
        else f"{second}._seal"
    )
    return f"""CASE
        WHEN {parsed}.error IS NULL AND string({sentinel}) = '{_SENTINEL}' THEN {transform(first)}
    END"""


def document_projections(
    json_expr: str, value_type: str, transform: Callable[[str], str] = str
) -> Projections:
    """Build projections that add ``document``: ``json_expr`` as ``value_type``, or null if invalid.

    A struct type accepts JSON objects and skips undeclared fields, which is the cheapest way to
    parse a document. The value is emitted by a generator because Catalyst would otherwise inline
    the parse into every filter on it, parsing each document several times. ``transform`` maps the
    SQL expression of the parsed value to that of the output value.
    """
    return [
        ["*", f"{_parse_wrapped(json_expr, value_type)} AS _parsed"],
        # A projection uses codegen even where a generator's argument would be interpreted.
        [
            "* EXCEPT (_parsed)",
            f"{_extract_single_value('_parsed', value_type, transform)} AS _value",
        ],
        ["* EXCEPT (_value)", f"explode(array(_value)) AS {DOCUMENT}"],
    ]


def apply_projections(df: DataFrame, projections: Projections) -> DataFrame:
    """Apply JSON-parsing projections in order."""
    allow_duplicate_keys(df.sparkSession)
    for expressions in projections:
        df = df.selectExpr(*expressions)
    return df


def apply_projections_sql(table: str, projections: Projections) -> str:
    """Build the SQL subquery equivalent to :func:`apply_projections`."""
    for expressions in projections:
        table = f"(SELECT {', '.join(expressions)} FROM {table})"
    return table


def with_document(df: DataFrame, json_expr: str, value_type: str) -> DataFrame:
    """Add the ``document`` column; see :func:`document_projections`."""
    return apply_projections(df, document_projections(json_expr, value_type))


def with_json_check(df: DataFrame, json_expr: str, output_col: str) -> DataFrame:
    """Add ``output_col``, which flags whether ``json_expr`` is exactly one standard JSON value."""
    variant_value = _extract_single_value(
        _parse_wrapped(json_expr, "variant"), "variant"
    )
    is_json = expr(f"{DOCUMENT} IS NOT NULL OR {variant_value} IS NOT NULL")
    return (
        with_document(df, json_expr, "struct<_: string>")
        .withColumn(output_col, is_json)
        .drop(DOCUMENT)
    )


def escape_numbers(json_expr: str) -> str:
    """Escape all numbers except short integers as delimited strings. Invalid JSON stays invalid."""
    pattern = rf"{_UP_TO_NUMBER}({NUMBER})(?=\s*+[,}}\]])"
    return f"""regexp_replace({json_expr}, r'{pattern}', '$1"{_OPEN}$2{_CLOSE}"')"""


def escape_numbers_for_variant(json_expr: str) -> str:
    """Apply :func:`escape_numbers` only in the rare case that a variant could alter a number."""
    return f"if({json_expr} RLIKE r'{_VARIANT_UNSAFE_NUMBER}', {escape_numbers(json_expr)}, {json_expr})"


def unescape_numbers(text_expr: str) -> str:
    """Restore the original number literals in a value or JSON text from an escaped document."""
    unescaped = f"""regexp_replace({text_expr}, '"?{_OPEN}|{_CLOSE}"?', '')"""
    return f"if(contains({text_expr}, '{_OPEN}'), {unescaped}, {text_expr})"


def is_blank(text: Column) -> Column:
    """Check whether ``text`` contains only spaces, tabs and line breaks."""
    return ~text.rlike(r"[^ \t\r\n]")


def digest(text: Column) -> Column:
    """Return the SHA-256 hash of ``text``, so that equality checks shuffle only 32 bytes."""
    return unhex(sha2(text, 256))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_prefix = left(schema_of_variant(value), lit(3))
    type_names = {
        "VOI": "null",
        "BOO": "boolean",
        "STR": "string",
        "ARR": "array",
        "OBJ": "object",
    }
    type_map = create_map(*(lit(item) for pair in type_names.items() for item in pair))
    return coalesce(try_element_at(type_map, type_prefix), lit("number"))
