"""Pattern-based detection of personal identifiers (PII). Every search is linear in the text length."""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers, in that order.

    Within each kind, matches are leftmost and non-overlapping. A match that fails validation is dropped, and no part
    of it is rescanned. IP octets must be at most 255, cards need 14 to 19 digits and a valid Luhn checksum, and phone
    numbers need 10 to 15 digits.
    """
    rules = [
        ("ip", _DOTTED_QUAD, has_octets),
        (
            "card",
            _DIGIT_GROUPS,
            lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
        ),
        ("phone", _INTERNATIONAL_NUMBER, lambda value: 10 <= len(digits(value)) <= 15),
    ]
    spans = (
        Span(kind, *m.span())
        for kind, regex, is_valid in rules
        for m in regex.finditer(text)
        if is_valid(m[0])
    )
    return [*_find_email_addresses(text), *spans]


def digits(value: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub("[^0-9]", "", value)


def has_octets(address: str) -> bool:
    """Return whether every dot-separated number is at most 255."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def passes_luhn(number: str) -> bool:
    """Return whether the number ends in a valid Luhn check digit."""
    weighted = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(reversed(digits(number)))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _find_email_addresses(text: str) -> Iterator[Span]:
    """Match each domain and extend it left over the local part. A left-to-right search would rescan long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()
