"""Test passage deduplication against a brute-force sliding-window implementation."""

from __future__ import annotations

import random

import pytest

from tests.builders import get_executed_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    sort_rows,
    generate_words,
    words_of,
)
from tripledger.llm.passages import DIFFERENCE_COVERS, drop_repeated_passages
from tripledger.llm.queries import read_table


def brute_force_passage_dedup(rows, window):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result.append((doc_id, retained_words, len(words), len(removed_positions)))
    return result


def cut(spark, rows, window=20):
    deduped_rows = collect_sorted_rows(
        drop_repeated_passages(corpus(spark, rows).repartition(5), window)
    )
    return [(doc_id, words_of(text), *counts) for doc_id, text, *counts in deduped_rows]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_every_difference_is_covered(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_removes_only_full_window_duplicates_at_every_offset_pair(spark):
    rng, texts = random.Random(6), []
    for offsets in ((a, b) for a in range(13) for b in range(13)):
        for passage in (generate_words(rng, 19), generate_words(rng, 20)):
            texts += [
                [f"{len(texts)}.{side}"] * offsets[side] + passage for side in (0, 1)
            ]
    rows = list(enumerate(map(" ".join, texts)))
    assert [row[3] for row in cut(spark, rows)] == [0, 0, 0, 20] * 169


@pytest.mark.parametrize("window", [1, 10, 20, 50])
def test_matches_brute_force_on_repetitive_texts(spark, settings, window):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(window)
    source_words = generate_words(rng, 600)
    common_passage = generate_words(rng, 60)

    def generate_passage() -> list[str]:
        start = rng.randrange(600)
        excerpt = source_words[start : start + rng.randrange(70)]
        return rng.choice(
            [
                common_passage,
                excerpt,
                excerpt,
                generate_words(rng, 9),
                ["la"] * 30,
                ["a", "b"] * 31,
            ]
        )

    texts = [
        " ".join(word for _ in range(4) for word in generate_passage())
        for _ in range(120)
    ]
    rows = list(zip(rng.sample(range(-100, 100), 120), texts))
    assert cut(spark, rows, window) == brute_force_passage_dedup(rows, window)


def test_handles_edge_cases(spark):
    long_doc_words = generate_words(random.Random(7), 150_000)
    first_text = " ".join(generate_words(random.Random(8), 30))
    rows = list(
        enumerate(
            [
                first_text,
                *EDGE_CASE_TEXTS,
                " ".join(long_doc_words),
                "\n".join(long_doc_words[50:]),
                first_text.upper(),
            ]
        )
    )
    expected = brute_force_passage_dedup(rows, 20)
    duplicate_and_null_id_rows = [expected[0], (None, *expected[0][1:])]
    assert cut(spark, [*rows, rows[0], (None, first_text)]) == sort_rows(
        [*expected, *duplicate_and_null_id_rows]
    )
    assert cut(spark, []) == []


def test_preserves_whitespace_in_remaining_text(spark):
    docs = corpus(spark, [(1, "a b c"), (2, " x\ty\na b c  z\n"), (3, None)])
    assert collect_sorted_rows(drop_repeated_passages(docs, 3), "text") == [
        (" x\ty\nz\n",),
        ("a b c",),
        (None,),
    ]


def test_texts_are_shuffled_only_once(spark, sample_data, settings):
    settings("spark.sql.adaptive.enabled", False)
    plan = get_executed_plan(
        drop_repeated_passages(read_table(spark, sample_data, "documents"))
    )
    assert plan.count("ReusedExchange [doc_id") == 1
