"""Detection of definite and candidate PII spans in text."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "name")

# Honorifics and other capitalised words that can precede a name but are not part of it.
TITLES = frozenset("dr dra frau herr mme mr mrs ms prof sr sra".split())
GREETINGS = frozenset("ask call contact dear email hello hi thanks".split())

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Covers every match of the three patterns above, so that they need not scan the whole text.
_NUMERIC_REGION_PATTERN = re.compile(r"[+(0-9][ ().0-9+-]{5,}")

_NUMBER_PATTERN = re.compile(r"\+?\(?[0-9](?:(?:[ .-]|\) ?| \()?[0-9])+")
_NATIONAL_ID_PATTERN = re.compile(r"\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2}")
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"[\w.%+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+"
)
_CAPITALISED_WORDS_PATTERN = re.compile(
    r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+)+"
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    certain: bool


def find_candidate_spans(text: str) -> list[Span]:
    """Return the rule-validated (``certain``) spans and any candidates that do not overlap them.

    Spans are sorted by start offset, then by kind. Runs in time linear in the text length.
    """
    numeric_regions = [match.span() for match in _NUMERIC_REGION_PATTERN.finditer(text)]
    certain_spans = sorted(
        [*_find_emails(text), *_find_valid_numbers(text, numeric_regions)],
        key=_span_sort_key,
    )
    starts = [span.start for span in certain_spans]
    running_max_end = list(
        accumulate((span.end for span in certain_spans), max, initial=0)
    )
    candidates = (
        *_find_candidate_numbers(text, numeric_regions),
        *_find_obfuscated_emails(text),
        *_find_names(text),
    )
    non_overlapping = (
        span
        for span in candidates
        if running_max_end[bisect_left(starts, span.end)] <= span.start
    )
    return sorted([*certain_spans, *non_overlapping], key=_span_sort_key)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone_number(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


NUMBER_RULES = {
    "ip": (_DOTTED_QUAD_PATTERN, is_ip_address),
    "card": (_DIGIT_GROUPS_PATTERN, _is_card_number),
    "phone": (_INTERNATIONAL_PHONE_PATTERN, _is_phone_number),
}


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, PII_KINDS.index(span.kind)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from the ``@``; a left-to-right scan is quadratic on long words."""
    prev_email_end = prev_domain_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_email_end, prev_domain_start)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        prev_domain_start = domain.start()
        if start < domain.start():
            prev_email_end = domain.end()
            yield Span("email", start, domain.end(), True)


def _find_valid_numbers(text: str, regions: list[tuple[int, int]]) -> Iterator[Span]:
    for kind, (pattern, is_valid) in NUMBER_RULES.items():
        matches = (
            match for region in regions for match in pattern.finditer(text, *region)
        )
        yield from (
            Span(kind, *match.span(), True) for match in matches if is_valid(match[0])
        )


def _find_candidate_numbers(
    text: str, regions: list[tuple[int, int]]
) -> Iterator[Span]:
    for match in (
        match for region in regions for match in _NUMBER_PATTERN.finditer(text, *region)
    ):
        num_digits = len(extract_digits(match[0]))
        if num_digits <= 12 and _DOTTED_QUAD_PATTERN.fullmatch(match[0]):
            yield Span("ip", *match.span(), False)
        elif _NATIONAL_ID_PATTERN.fullmatch(match[0]):
            yield Span("national_id", *match.span(), False)
        elif 7 <= num_digits <= 19:
            is_card = num_digits >= 13 and not match[0].startswith("+")
            yield Span("card" if is_card else "phone", *match.span(), False)


def _find_obfuscated_emails(text: str) -> Iterator[Span]:
    if "[at]" in text or "(at)" in text:
        yield from (
            Span("email", *match.span(), False)
            for match in _OBFUSCATED_EMAIL_PATTERN.finditer(text)
        )


def _find_names(text: str) -> Iterator[Span]:
    for match in _CAPITALISED_WORDS_PATTERN.finditer(text):
        start = match.start()
        for word in match[0].split(" ")[:-1]:
            if word.lower() not in TITLES and word.lower() not in GREETINGS:
                break
            start += len(word) + 1
        yield Span("name", start, match.end(), False)
