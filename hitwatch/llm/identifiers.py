"""Detect structured PII: email addresses, IPv4 addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Iterator

import regex

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# The lookbehinds do not affect the matches. They prevent rescanning a long run from each of its characters.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
)
_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_identifiers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield `kind, start, end` and the normalized value of each identifier, ordered by kind and then by start.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped without
    trying a shorter one.
    """
    for match in _EMAIL.finditer(text) if "@" in text else ():
        yield "email", *match.span(), match[0].lower()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span(), ".".join(octets)
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span(), digits
    for match in _PHONE.finditer(text):
        if 8 <= len(digits := _extract_digits(match[0])) <= 15:
            yield "phone", *match.span(), f"+{digits}"


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
