"""Conversion of JSON values to column types. Values that cannot be converted become null.

Spark's built-in casts are too permissive here: they accept ``"2024"`` as a timestamp and non-ASCII
digits as a number, so every string is validated against its format first. The functions take and
return SQL expressions, so that an entire model is converted in one ``selectExpr``.
"""

from truecurve.schemas import FLAG, TEXT, TIME

NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# Captures a quoted or unquoted number, truncating its exponent to four digits. A longer exponent
# still overflows or rounds to zero, and the cast avoids expanding a number such as 1e-999999999.
_JSON_NUMBER = rf'\A"?(?={NUMBER}"?\z)([-.\d]+(?:[eE][+-]?0*\d{{1,4}})?)'

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ZONE = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO_TIMESTAMP = rf"\A({_DATE}(?:\z|[T ]{_TIME}))(?:{_ZONE})?\z"

# Strings accepted as true and as false, case-insensitive.
_TRUE_PATTERN = r"(?i)\A(?:true|t|yes|y|1)\z"
_FALSE_PATTERN = r"(?i)\A(?:false|f|no|n|0)\z"


def parsed_type(column_type: str) -> str:
    """Return the type to parse a JSON field as before converting it to ``column_type``.

    A variant preserves numeric precision and distinguishes ``2`` from ``"2"``; a string is cheaper.
    """
    return "string" if column_type in (TEXT, TIME) else "variant"


def convert(value_expr: str, column_type: str) -> str:
    """Convert a field that was parsed as :func:`parsed_type` to ``column_type``."""
    if column_type == TEXT:
        return value_expr
    if column_type == TIME:
        return to_timestamp_ntz(value_expr)
    if column_type == FLAG:
        return to_boolean(value_expr)
    return to_decimal(value_expr, column_type)


def to_timestamp_ntz(text_expr: str) -> str:
    """Parse an ISO date or timestamp, ignoring its UTC offset and truncating to microseconds."""
    return f"try_cast(regexp_extract({text_expr}, r'{_ISO_TIMESTAMP}') AS {TIME})"


def to_decimal(value_expr: str, decimal_type: str) -> str:
    """Convert a JSON number or numeric string to a decimal, rounding half away from zero."""
    # regexp_extract would return '' for every JSON null, and casting '' incurs a costly exception.
    number_expr = (
        f"get(regexp_extract_all(to_json({value_expr}), r'{_JSON_NUMBER}'), 0)"
    )
    return f"try_cast({number_expr} AS {decimal_type})"


def to_boolean(value_expr: str) -> str:
    """Convert a JSON boolean, number (only zero is false) or boolean-like string to a boolean."""
    return rf"""CASE
        WHEN string({value_expr}) RLIKE r'{_TRUE_PATTERN}' THEN true
        WHEN string({value_expr}) RLIKE r'{_FALSE_PATTERN}' THEN false
        WHEN to_json({value_expr}) RLIKE r'\A-?\d' THEN try_cast(string({value_expr}) AS double) != 0
    END"""
