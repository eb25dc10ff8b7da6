"""Regex detection of fixed-format PII. Every search runs in linear time on any input."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text range, with offsets in code points. The end is exclusive."""

    kind: str
    start: int
    end: int


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_RUN_START = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield emails that directly follow the last match or begin a run of local-part characters."""
    pos = 0
    while text.find("@", pos) >= 0 and (
        match := _EMAIL.match(text, pos) or _EMAIL_AT_RUN_START.search(text, pos)
    ):
        yield match
        pos = match.end()


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


_DETECTORS: dict[
    str, tuple[Callable[[str], Iterator[re.Match]], Callable[[str], bool]]
] = {
    "email": (_find_emails, bool),
    "ip": (_IP.finditer, _has_valid_octets),
    "card": (_CARD.finditer, _is_card_number),
    "phone": (_PHONE.finditer, lambda number: 9 <= sum(map(str.isdigit, number)) <= 15),
}
PII_KINDS = tuple(_DETECTORS)


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, dropping invalid ones."""
    return [
        Span(kind, *match.span())
        for kind, (search, is_valid) in _DETECTORS.items()
        for match in search(text)
        if is_valid(match[0])
    ]
