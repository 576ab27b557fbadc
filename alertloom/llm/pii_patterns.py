"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A PII span from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


class _Pattern(NamedTuple):
    """A regex split into ``lead`` and ``rest``, with an ``is_valid`` check for each match."""

    lead: str
    rest: str
    is_valid: Callable[[str], bool]


def _digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 10 <= len(_digits(match)) <= 15


PATTERNS = {
    "email": _Pattern(
        r"[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool
    ),
    "ip": _Pattern(r"[0-9]+", r"(?:\.[0-9]+){3}", _is_ip_address),
    "card": _Pattern(r"[0-9]", r"(?:[ -]?[0-9])+", _is_card_number),
    "phone": _Pattern(r"\+", r"[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}


def find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield (text index, span) for each pattern's leftmost, non-overlapping matches, if valid.

    Arrow's regex engine prefilters to the few texts with any match. Within those, a ``lead``
    without its ``rest`` is consumed whole rather than retried from each character, which keeps
    the scan linear.
    """
    for kind, (lead, rest, is_valid) in PATTERNS.items():
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, lead + rest)
        ).to_pylist():
            for match in re.finditer(f"{lead}({rest})?", texts[text_idx].as_py()):
                if match[1] and is_valid(match[0]):
                    yield text_idx, Span(kind, *match.span())
