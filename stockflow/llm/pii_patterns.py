"""Regex detection of PII in standard formats. Each search is linear in the text length."""

import re
import string
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
# Each digit's contribution to the Luhn checksum when in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for the leftmost non-overlapping matches of each PII kind.

    IP octets must be at most 255, card numbers must have 12 to 19 digits and pass the Luhn check,
    and phone numbers must have 9 to 15 digits. Invalid matches are dropped and not rescanned.
    """
    yield from (("email", start, end) for start, end in _find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_valid_ip),
        ("card", _CARD, _is_valid_card),
        ("phone", _PHONE, lambda found: 9 <= len(_NOT_DIGITS.sub("", found)) <= 15),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backwards for the local part to avoid rescanning long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_LOCAL_PART_CHARS))
        min_start = domain.end() if start < at_index else at_index + 1
        if start < at_index:
            yield start, domain.end()


def _is_valid_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(found: str) -> bool:
    digits = _NOT_DIGITS.sub("", found)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
