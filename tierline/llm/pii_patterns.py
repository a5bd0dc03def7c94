"""Rule-based PII detection using regular expressions and check digits, in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "address", "national_id", "secret")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9][0-9]*+(?:[ -][0-9]++)*")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not truncated."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IPV4_PATTERN, is_address),
            ("card", _DIGIT_GROUPS_PATTERN, is_card),
            ("phone", _INTERNATIONAL_PHONE_PATTERN, _is_phone),
        ):
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans


def is_address(text: str) -> bool:
    """Return whether ``text`` is an IPv4 address: four dot-separated numbers, each at most 255."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return bool(_IPV4_PATTERN.fullmatch(text)) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def is_card(text: str) -> bool:
    """Return whether ``text`` has 14 to 19 digits with a valid Luhn checksum."""
    digits = _NON_DIGIT_PATTERN.sub("", text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_NON_DIGIT_PATTERN.sub("", text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each ``@``, since trying every start offset is quadratic on long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start() + 1
