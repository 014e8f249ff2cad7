"""Pattern-based PII detectors. Each runs in linear time on any input."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone", "secret")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ASSIGNED_VALUE_PATTERN = re.compile(r"""[=:] ?["']?([A-Za-z0-9_+/.-]{16,})""")
_SECRET_NAME_PATTERN = re.compile(
    r"""(?i)(?:key|password|passwd|secret|token)["']? ?$"""
)
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII match covering code points ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_personal_data(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each of `PII_TYPES`, by type then position.

    IP addresses must have octets of at most 255, card numbers 16 to 19 digits that pass the Luhn
    check, and phone numbers 8 to 15 digits after a plus sign. A match that fails validation is
    discarded entirely. A secret is a long value that contains a digit and is assigned to a key,
    password or token.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
        spans += _find_secrets(text)
    return spans


def canonicalize_value(kind: str, value: str) -> str:
    """Normalize a value so that different formats of the same entity compare equal."""
    return (
        _NON_DIGIT_PATTERN.sub("", value)
        if kind in ("card", "phone")
        else value.lower()
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning back from each @ to avoid trying every possible start."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _find_secrets(text: str) -> Iterator[Span]:
    for match in _ASSIGNED_VALUE_PATTERN.finditer(text):
        prefix = text[max(match.start() - 10, 0) : match.start()]
        if _SECRET_NAME_PATTERN.search(prefix) and _NON_DIGIT_PATTERN.sub("", match[1]):
            yield Span("secret", *match.span(1))


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)[::-1]
    if not 16 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15
