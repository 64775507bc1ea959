"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_digits(match)) <= 15


# Pattern and validator for each identifier kind. The lookbehinds do not affect the matches; they
# keep the search linear by preventing retries from the middle of a run that already failed.
_RECOGNISERS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_RECOGNISERS)
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, ordered by kind, then start.

    Invalid matches are discarded entirely. Spans of different kinds may overlap.
    """
    return [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (pattern, is_valid) in _RECOGNISERS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def normalise_identifier(text: str, span: Span) -> str:
    """Return the identifier's canonical form: lowercase, and digits only for cards and phones."""
    value = text[span.start : span.end].lower()
    return re.sub("[^0-9]", "", value) if span.kind in ("card", "phone") else value


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Redact ``spans`` from ``text``. Overlapping spans merge and use the first replacement."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], span.replacement
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
