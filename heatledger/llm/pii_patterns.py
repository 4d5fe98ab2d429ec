"""Regex detection of fixed-format PII. The patterns run in linear time on any input."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "national_id", "secret")

_MAILBOX_CHARACTERS = f"{string.ascii_letters}{string.digits}._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII span of one kind, from code point offset ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find emails, IP addresses, card numbers and international phone numbers, in that order.

    Matches of the same kind never overlap. If a match fails validation, its substrings are not
    retried.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        detectors = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += (
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first and extend it left, to avoid attempting a match at every letter."""
    prev_domain_start = last_email_end = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        min_start = max(prev_domain_start, last_email_end)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        prev_domain_start = domain.start()
        if start < domain.start():
            last_email_end = domain.end()
            yield Span("email", start, last_email_end)


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_DIGIT.findall(match)) <= 15
