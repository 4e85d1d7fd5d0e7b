"""High-confidence PII detection using regular expressions and validators."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect matches; it keeps the search linear on long runs of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII span with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits have a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _NOT_DIGIT.sub("", found)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", found)) <= 15


_VALIDATED_PATTERNS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield leftmost non-overlapping emails, scanning outwards from each ``@`` in linear time."""
    reversed_text = text[::-1] if "@" in text else ""
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        if local := _LOCAL_PART.match(
            reversed_text, len(text) - domain.start(), len(text) - last_end
        ):
            last_end = domain.end()
            yield Span("email", len(text) - local.end(), last_end)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, ordered by start, then kind."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in _VALIDATED_PATTERNS:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)
