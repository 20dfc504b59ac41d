"""Labeling functions that vote on whether a span is PII: 1 for PII, -1 for not PII, 0 to abstain.

Each one is a noisy heuristic. ``label_model`` learns how reliable each one is.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from tripledger.llm import spans
from tripledger.llm.spans import PII_KINDS, Span

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
# No supported format exceeds the maximum length of an email address.
_MAX_VALUE_LENGTH = 254
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")

# Common formats for each PII kind, followed by non-PII formats (dates, years and amounts).
_PII_FORMAT_PATTERNS = {
    "email": re.compile(r".+(@|\Wat\W).+(\.|\Wdot\W) ?[A-Za-z]{2,}"),
    "ip": re.compile(r"\d{1,3}(\.\d{1,3}){3}"),
    "card": re.compile(r"\d{4}([ .-])\d{4,6}\1\d{4,5}(\1\d{1,4})?"),
    "phone": re.compile(r"(\+\d{1,3} )?(\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,5}[ .-]\d{4}"),
    "national_id": re.compile(r"(?!000)[\d.-]+"),
}
_NON_PII_FORMAT_PATTERN = re.compile(
    r"\d{4}[.-]\d\d[.-]\d\d( \d\d)?|\d\d[.-]\d\d[.-]\d{4}|[12]\d{3}([ -][12]\d{3})+"
    r"|\d+\.\d+|\d{1,3}([ .]\d{3})+"
)

# Gazetteers: common names in the languages of Europe and the Americas, words in non-person entity
# names, top-level domains, card issuer prefixes, and calling codes.
_GIVEN_NAMES = frozenset(
    """alice ana andrea anna antonio barbara carlos carmen charles claire daniel david elena
    elizabeth emma francisco hans james jean jennifer joão john jorge josé juan julia klaus laura
    linda lucas luis maria marie mary michael patricia paul paulo pedro peter pierre richard robert
    sarah sophie stefan susan thomas ursula william""".split()
)
_FAMILY_NAMES = frozenset(
    """becker bernard brown costa davis dubois durand fernández ferreira fischer garcia garcía
    gonzález johnson jones lópez martin martínez meyer miller moreau müller oliveira pereira pérez
    rodríguez rossi sánchez santos schmidt schneider silva smith souza taylor wagner weber williams
    wilson""".split()
)
_NON_PERSON_WORDS = frozenset(
    """airport avenue bank city college company county foundation hospital hotel institute license
    ministry museum park river road saint san school software station street university""".split()
)
_TOP_LEVEL_DOMAINS = tuple("br com de edu es fr gov io net org pt uk".split())
_CARD_ISSUER_PREFIXES = tuple("34 35 36 37 4 51 52 53 54 55 6011 65".split())
_CALLING_CODES = tuple("+1 +33 +34 +351 +39 +44 +49 +52 +55 +81 +86 +91".split())

# Keywords that typically precede each PII kind, and those that precede non-PII numbers and names.
_PII_CONTEXT_KEYWORDS = {
    "email": frozenset("contact correo courriel email mail write".split()),
    "ip": frozenset("address client host ip login".split()),
    "card": frozenset("amex card carte cartão karte mastercard tarjeta visa".split()),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon telefone teléfono téléphone".split()
    ),
    "national_id": frozenset("cpf security ssn taxpayer".split()),
    "name": spans.TITLES
    | spans.GREETINGS
    | {"name", "nom", "nombre", "nome", "signed"},
}
_NON_PII_CONTEXT_KEYWORDS = frozenset(
    "build invoice isbn model order serial sku total tracking version".split()
)


class Mention(NamedTuple):
    """A candidate span and the surrounding context used by the labeling functions."""

    kind: str
    value: str
    certain: bool
    words_before: frozenset[str]
    inside_token: bool


def fixed_rule(mention: Mention) -> int:
    """Vote 1 if a deterministic rule accepted the span, or -1 if it matched but was rejected."""
    if mention.certain:
        return 1
    rule = spans.NUMBER_RULES.get(mention.kind)
    return -bool(rule and rule[0].fullmatch(mention.value))


def usual_form(mention: Mention) -> int:
    if mention.kind == "name":
        return -(mention.value.count(" ") > 3)
    if mention.kind != "ip" and _NON_PII_FORMAT_PATTERN.fullmatch(mention.value):
        return -1
    if len(mention.value) > _MAX_VALUE_LENGTH:
        return 0
    return int(bool(_PII_FORMAT_PATTERNS[mention.kind].fullmatch(mention.value)))


def check_digits(mention: Mention) -> int:
    digits = spans.extract_digits(mention.value)
    if mention.kind == "card":
        is_valid = spans.passes_luhn(digits)
    elif mention.kind == "ip":
        is_valid = spans.is_ip_address(mention.value)
    elif mention.kind == "national_id" and len(digits) == 11:
        # A Brazilian taxpayer number (CPF) ends in two check digits: weighted sums modulo 11.
        sums = (
            sum(digit * (n + 1 - i) for i, digit in enumerate(digits[:n]))
            for n in (9, 10)
        )
        is_valid = [10 * total % 11 % 10 for total in sums] == digits[9:]
    else:
        return 0
    return 1 if is_valid else -1


def monotony(mention: Mention) -> int:
    """Vote -1 for placeholder values that repeat a word or a single digit."""
    if mention.kind == "name":
        return -(len(set(words := mention.value.split())) < len(words))
    return -(
        mention.kind != "email" and len(set(spans.extract_digits(mention.value))) == 1
    )


def known_beginning(mention: Mention) -> int:
    if mention.kind == "name":
        return int(mention.value.split()[0].lower() in _GIVEN_NAMES)
    if mention.kind == "card":
        return 1 if mention.value.startswith(_CARD_ISSUER_PREFIXES) else -1
    return int(mention.kind == "phone" and mention.value.startswith(_CALLING_CODES))


def known_ending(mention: Mention) -> int:
    words = _LETTERS_PATTERN.findall(mention.value.lower())
    if mention.kind == "name":
        return (
            -1
            if _NON_PERSON_WORDS.intersection(words)
            else int(words[-1] in _FAMILY_NAMES)
        )
    return int(bool(words) and words[-1] in _TOP_LEVEL_DOMAINS)


def announced(mention: Mention) -> int:
    if mention.words_before & _PII_CONTEXT_KEYWORDS[mention.kind]:
        return 1
    return -bool(mention.words_before & _NON_PII_CONTEXT_KEYWORDS)


def stands_alone(mention: Mention) -> int:
    """Vote -1 if the span is part of a longer token, such as the digits in a checksum."""
    return -mention.inside_token


LABELERS = (
    fixed_rule,
    usual_form,
    check_digits,
    monotony,
    known_beginning,
    known_ending,
    announced,
    stands_alone,
)
_SEPARATORS = " .-("
NUM_FEATURES = 2 * len(LABELERS) + len(PII_KINDS) + len(_SEPARATORS)


def evidence(text: str, span: Span) -> int:
    """Encode a span's features as a bitmask of ``NUM_FEATURES`` bits.

    From the least significant bit: positive votes, negative votes, PII kind, separators used.
    """
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    mention = Mention(
        span.kind,
        text[span.start : span.end],
        span.certain,
        frozenset(_LETTERS_PATTERN.findall(left_context.lower())[-_CONTEXT_WORDS:]),
        left_context[-1:].isalnum() or text[span.end : span.end + 1].isalnum(),
    )
    votes = [labeler(mention) for labeler in LABELERS]
    bits = (
        *(vote > 0 for vote in votes),
        *(vote < 0 for vote in votes),
        *(kind == span.kind for kind in PII_KINDS),
        *(separator in mention.value for separator in _SEPARATORS),
    )
    return sum(bit << position for position, bit in enumerate(bits))
