"""Regex-based detection of personal identifiers (PII). Every pattern runs in linear time, even on adversarial input."""

from __future__ import annotations

import re
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

IDENTIFIER_PREFILTER_PATTERN = (
    r"[@0-9](?:(?<=@)|\.[0-9]++\.[0-9]++\.[0-9]|(?:[ ().-]*+[0-9]){8})"
)
"""Prefilter for Spark's ``rlike``. Matches every text that contains an identifier, with few false positives."""

# The domain is optional so that a long word without one is scanned once instead of rescanned from each character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A text span in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return _NON_DIGIT.sub("", value)


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def find_identifiers(text: str) -> list[Span]:
    """Return the validated leftmost matches of each kind, ordered by kind and offset. Different kinds may overlap.

    An IP address must have octets up to 255, a card number 13 to 19 digits that pass the Luhn check, and a phone number
    a leading plus and 9 to 15 digits. A match that fails validation is discarded entirely.
    """
    matches_by_kind = (
        (match for match in _EMAIL.finditer(text) if match[1]) if "@" in text else (),
        (match for match in _IP.finditer(text) if _is_ip_address(match[0])),
        (match for match in _CARD.finditer(text) if _is_card_number(match[0])),
        (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in zip(IDENTIFIER_KINDS, matches_by_kind)
        for match in matches
    ]


def normalise_identifier(text: str, span: Span) -> str:
    """Return the canonical ``kind:value`` key of a span: digits only for cards and phones, otherwise lowercased."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
