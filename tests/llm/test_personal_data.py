"""Test personal data (PII) detection. All names, addresses and numbers here are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus
from tripledger.llm import queries
from tripledger.llm.label_model import estimate_reliabilities
from tripledger.llm.personal_data import find_personal_data
from tripledger.llm.spans import find_candidate_spans


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def is_luhn_valid(number):
    products = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(number[::-1])
    )
    return sum(map(int, products)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: 10 <= len(extract_digits(v)) <= 15,
    ),
}
FRAGMENTS = [
    *"aé😀@.- +()0\n",
    *"@b.c|00255|256|1.2.3|+1 (2|5550123456|4111 1111|11111111".split("|"),
]


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_candidate_spans(text) if span.certain
    ] == find_expected_spans(text)


def test_estimates_reliabilities_from_votes_without_ground_truth():
    rng = np.random.default_rng(12)
    expected = np.array([0.95, 0.9, 0.75, 0.6])
    true_labels = rng.choice([1, -1], (20_000, 1), p=[0.2, 0.8])
    votes = true_labels * np.where(rng.random((20_000, 4)) < expected, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    reliabilities, _ = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert reliabilities == pytest.approx(expected, abs=0.02)


def test_classifier_detects_pii_missed_by_rules_without_false_positives(spark):
    expected = {
        "😀 ana@mail.example, 10.0.0.1": [
            ("email", "ana@mail.example"),
            ("ip", "10.0.0.1"),
        ],
        "order 4111111111111111": [("card", "4111111111111111")],
        "Please call (555) 010-0199 today": [("phone", "(555) 010-0199")],
        "Dear Maria Santos, welcome": [("name", "Maria Santos")],
        "write to jo [at] mail [dot] org": [("email", "jo [at] mail [dot] org")],
        "CPF 123.456.789-09": [("national_id", "123.456.789-09")],
        "card 4111.1111.1111.1111": [("card", "4111.1111.1111.1111")],
        "the number 4111111111111112": [],
        "on 2024-03-05, for 1 250 000 or 3.14159265": [],
        "version 300.1.2.3 of the Apache License": [],
        "invoice 555-010-0199 and hash 9f14702985d": [],
        "Maria Maria Maria met Quiet River Walking": [],
    }
    texts = list(expected)
    detections = collect_sorted_rows(
        find_personal_data(corpus(spark, enumerate(texts)))
    )
    actual = {
        texts[doc_id]: [(s.kind, texts[doc_id][s.start : s.end]) for s in spans]
        for doc_id, spans in detections
    }
    assert actual == expected


def test_handles_edge_cases_and_long_repetitive_texts(spark):
    repetitive_texts = [
        fragment * 300_000 + " x@y.zz"
        for fragment in ("a", "7", "@", "1.", "+1", "Aa ")
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts]),
        (None, "x@y.zz"),
        (99, "x@y.zz"),
        (99, "x@y.zz"),
    ]
    spans_df = find_personal_data(corpus(spark, rows))
    email_counts_df = spans_df.selectExpr(
        "doc_id", "size(filter(spans, span -> span.kind = 'email'))"
    )
    assert [count for _, count in collect_sorted_rows(email_counts_df)] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1] * 9
    assert find_personal_data(corpus(spark, [])).collect() == []


def test_query_counts_rule_based_spans_and_does_not_flag_clean_documents(
    spark, sample_data
):
    def build_expected_row(doc_id, text):
        spans = find_expected_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in RULES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    docs = collect_sorted_rows(
        queries.read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    actual_df = queries.personal_data_spans(spark, sample_data)
    assert collect_sorted_rows(actual_df) == [build_expected_row(*doc) for doc in docs]
