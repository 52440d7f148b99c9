"""Regex-based detection of well-formed PII."""

from __future__ import annotations

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also consume prefixes that do not lead to an address, to avoid rescanning them from
# every character. A match only counts as an address if it captures the ``rest`` group.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII span covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation, sorted by kind and start.

    A match that fails validation is discarded entirely. Matches of different kinds may overlap. Runs in time
    linear in the text length.
    """
    matches_by_kind = {
        "email": (
            match
            for match in _EMAIL_PATTERN.finditer(text if "@" in text else "")
            if match["rest"]
        ),
        "ip": (
            match
            for match in _IP_PATTERN.finditer(text)
            if match["rest"] and _has_valid_octets(match[0])
        ),
        "card": (
            match
            for match in _CARD_PATTERN.finditer(text)
            if _is_valid_card_number(_DIGIT_PATTERN.findall(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_DIGIT_PATTERN.findall(match[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span())
        for kind in PII_KINDS
        for match in matches_by_kind[kind]
    ]


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card_number(digits: list[str]) -> bool:
    """Check for 13 to 19 digits and a valid Luhn checksum."""
    if not 13 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
