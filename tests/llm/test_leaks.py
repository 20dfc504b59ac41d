"""Test benchmark leak detection against a brute-force substring edit distance."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, get_executed_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    generate_words,
)
from tripledger.llm import queries
from tripledger.llm.leaks import LeakSearchConfig, drop_leaks, find_leaks
from tripledger.llm.random_walk import find_closest_passage

BENCHMARK_SCHEMA = "item_id long, text string"


def fewest_edits(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_closest_passage(pattern, text) == fewest_edits(pattern, text)


@pytest.mark.parametrize("part_bytes", [4_000, 8 << 20])
def test_finds_edited_items_at_target_recall_without_false_positives(spark, part_bytes):
    rng = random.Random(15)
    items = [generate_words(rng, size) for size in [*range(10, 70, 2), 150]]
    rows, expected = [], set()
    for doc_id in range(620):
        item_id = doc_id % len(items)
        item = items[doc_id % len(items)]
        num_edits = rng.choice([0, 1, len(item) // 5, len(item) // 5, len(item) // 3])
        prefix = generate_words(rng, rng.randrange(20))
        words = (
            prefix
            + apply_random_edits(rng, item, num_edits)
            + generate_words(rng, rng.randrange(20))
        )
        rows.append((doc_id, " ".join(words)))
        if (distance := fewest_edits(item, words)[0]) <= len(item) // 5:
            expected.add((doc_id, item_id, distance))

    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    leaks_df = find_leaks(
        corpus(spark, rows), benchmark_df, LeakSearchConfig(part_bytes=part_bytes)
    )
    actual = set(collect_sorted_rows(leaks_df, "doc_id", "item_id", "edits"))
    assert {leak for leak in expected if leak[2] == 0} <= actual <= expected
    assert len(actual) >= 0.98 * len(expected) > 450
    assert "Exchange" not in get_executed_plan(leaks_df)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "Größe, what is the ninth stone of Ümlaut hill?"
    reformatted_item = "“GRÖSSE” what is—the### ninth\nstone of ümlaut HILL"
    long_text = " ".join(generate_words(random.Random(16), 200_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (20, f"{long_text} {item}"),
        *[(21, reformatted_item)] * 2,
    ]
    rows += [
        (None, item),
        (22, "Größe, what is the"),
        (23, "ninth stone of Ümlaut hill?"),
    ]
    docs = corpus(spark, rows).coalesce(1)
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (2, None), (3, " ?"), (None, "123 456")],
    )

    actual = collect_sorted_rows(find_leaks(docs, benchmark_df))
    assert actual == [
        (7, None, 0, 2),
        (20, 1, 0, 200_009),
        *[(21, 1, 0, 9)] * 2,
        (None, 1, 0, 9),
    ]
    clean_df = drop_leaks(docs, benchmark_df, LeakSearchConfig(part_bytes=50))
    assert clean_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(clean_df, "doc_id")] == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        22,
        23,
    ]
    assert drop_leaks(docs, benchmark_df.limit(0)).count() == len(rows)
    assert find_leaks(docs.limit(0), benchmark_df).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, sample_data):
    items = collect_sorted_rows(
        queries.read_table(spark, sample_data, "benchmark"), "text"
    )
    docs = collect_sorted_rows(
        queries.read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(item.lower() in text.lower() for (item,) in items))
        for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_data), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(contaminated for _, contaminated in expected)
