"""Helpers for ``timestamp_ntz`` values, independent of the Python and session time zones."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, rpad, to_date, translate, trunc, when

from truecurve.schemas import TIME


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast(TIME)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as an ISO string with six fractional digits.

    ``date_format`` uses the session time zone and would shift timestamps that fall in a DST gap.
    """
    text = translate(timestamp.cast("string"), " ", "T")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(to_date(timestamp), "month")
