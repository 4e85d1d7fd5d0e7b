"""Text column expressions that use only built-in Spark functions."""

import json
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    from_json,
    lit,
    regexp_extract_all,
    substring,
    transform,
    translate,
)

# In Java regexes, whitespace is the space and the five characters from tab to carriage return.
WORD = r"\S+"


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array of any length from one literal, which the optimizer parses once."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once per row.

    An alias does not guarantee this: the optimizer may inline it into a lambda, where it would be
    re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_substrings(data: Column, spans: Column) -> Column:
    """Add to each (``start``, ``length``) struct its ``bytes``, evaluating ``data`` only once."""

    def add_bytes(source: Column) -> Column:
        return transform(
            spans,
            lambda s: s.withField(
                "bytes", substring(source, s["start"] + 1, s["length"])
            ),
        )

    return let(data, add_bytes)
