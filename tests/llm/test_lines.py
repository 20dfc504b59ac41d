"""Test line deduplication against a brute-force count, and the line index lifecycle."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import get_executed_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    corpus,
    sort_rows,
    generate_words,
)
from tripledger.llm.lines import (
    LineIndex,
    drop_common_lines,
    hash_lines,
    drop_common_lines_with_index,
)

OUTPUT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows, min_documents=5):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}

    def deduplicate_lines(doc_id, text):
        def should_drop(line):
            is_common = (
                len(normalize(line)) >= 40
                and len(doc_ids_by_line[normalize(line)]) >= min_documents
            )
            return is_common and doc_id not in (
                None,
                max(doc_ids_by_line[normalize(line)]),
            )

        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if not should_drop(line)]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return sort_rows(deduplicate_lines(*row) for row in rows)


def documents(count):
    rng = random.Random(9)
    line_pool = [
        " ".join(generate_words(rng, rng.randint(5, 11))) for _ in range(80)
    ] + ["é" * 39, "é" * 40, ""]

    def generate_line() -> str:
        line = line_pool[0] if rng.random() < 0.3 else rng.choice(line_pool)
        return rng.choice(["{}", " {}\r", "\t{}"]).format(
            rng.choice([line, line.upper()])
        )

    doc_ids = rng.sample(range(-count, count), count)
    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force_including_edge_cases(spark, batches):
    rows = documents(200)
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, "\n".join([rows[0][1]] * 5_000)], start=-999)
    ]
    rows += [
        *[(900, "x" * 50)] * 5,
        (899, "x" * 50),
        (None, rows[1][1]),
        (rows[2][0], rows[3][1]),
    ]
    docs = corpus(spark, rows)
    deduped_df = drop_common_lines(docs, batches=batches)
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    assert collect_sorted_rows(deduped_df, *OUTPUT_COLUMNS) == brute_force_line_dedup(
        rows
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_common_lines(corpus(spark, [])).collect() == []


def test_index_compacts_reopens_and_recovers_from_failed_batch(spark, tmp_path):
    rows = documents(100)
    batches = [hash_lines(corpus(spark, rows[batch_id::5])) for batch_id in range(5)]

    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), min_documents=3, fanout=2)

    for batch_id in (0, 1, 1, 2, 3):
        open_index().add(batch_id, batches[batch_id])
    with pytest.raises(Exception, match="stopped on purpose"):
        open_index().add(
            4, batches[4].filter(F.raise_error("stopped on purpose").isNull())
        )
    open_index().add(4, batches[4])

    index, docs = open_index(), corpus(spark, rows)
    assert [(run.first, run.last, run.level) for run in index.runs] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    assert len(index.superseded_folders()) == 6
    for entries_df in (spark.read.parquet(index.runs[0].folder), index.common_lines()):
        hashes = [row.hash for row in entries_df.collect()]
        assert len(set(hashes)) == len(hashes) > 0
    deduped_df = drop_common_lines_with_index(docs, hash_lines(docs), index)
    assert collect_sorted_rows(deduped_df, *OUTPUT_COLUMNS) == brute_force_line_dedup(
        rows, 3
    )


def test_batch_writes_only_changed_entries_without_shuffling_existing_runs(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), min_documents=1)
    written_dfs = []
    index.add(0, hash_lines(corpus(spark, [(9, "known")]), min_length=1))
    monkeypatch.setattr(
        index, "_write", lambda entries, *_, **__: written_dfs.append(entries)
    )
    index.add(1, hash_lines(corpus(spark, [(1, "known\nnew")]), min_length=1))

    plan = get_executed_plan(written_dfs[0])
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert "Exchange" not in plan.rpartition("+- Sort")[2]
    assert collect_sorted_rows(written_dfs[0], "documents", "keeper") == [(1, 1)]
