"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    generate_words,
)
from tripledger.runtime import materialize

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR must name the vocabulary folder",
)

RNG = random.Random(17)
BOILERPLATE = " ".join(generate_words(RNG, 12))
BENCHMARK_ITEM = "\n".join(
    " ".join(generate_words(RNG, num_words)) for num_words in (6, 25, 5)
)
CLEAN_DOC_WORDS = {doc_id: generate_words(RNG, 200) for doc_id in range(30)}
TEXTS = {
    **{doc_id: " ".join(words) for doc_id, words in CLEAN_DOC_WORDS.items()},
    **{doc_id: f"BUY{doc_id}!! NOW!! " * 80 for doc_id in range(30, 40)},
    **{
        doc_id: f"{BOILERPLATE}\n{' '.join(generate_words(RNG, 200))}"
        for doc_id in range(40, 45)
    },
    -1: f"{BOILERPLATE}\n",
    50: " ".join(apply_random_edits(RNG, CLEAN_DOC_WORDS[3], 2)),
    **{
        doc_id: " ".join(
            [*generate_words(RNG, 99), BENCHMARK_ITEM, *generate_words(RNG, 99)]
        )
        for doc_id in range(60, 65)
    },
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": corpus(spark, TEXTS.items()).withColumn(
            "n_chars", F.length("text")
        ),
        "labels": create_df(
            spark, "doc_id long, quality int", ((n, int(n < 30)) for n in range(10, 37))
        ),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes, dropped_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == expected_dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    input_df.join(docs_df, "doc_id", "anti"), "doc_id"
                )
            ]
        )
    assert dropped_ids == [list(range(30, 40)), [-1], [50], list(range(60, 65))]
    assert collect_sorted_rows(
        docs_df.filter(F.col("text").contains(BOILERPLATE)), "doc_id"
    ) == [(44,)]
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    encoded_df = corpus_pipeline.run_pipeline(spark, folder)
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(
        corpus_pipeline.encode_documents(spark, docs_df, folder)
    )
    assert encoded_df.filter("lossless AND n_tokens > 200").count() == 35


def test_quality_filter_classifies_new_documents_regardless_of_id(spark, folder):
    bad_text, good_text = TEXTS[38], TEXTS[2]
    batch_df = corpus(
        spark, [(10, bad_text), (35, good_text), (1_000, bad_text), (1_001, good_text)]
    )
    filtered_df = corpus_pipeline.keep_good_documents(spark, batch_df, folder)
    assert collect_sorted_rows(filtered_df, "doc_id") == [(35,), (1_001,)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    long_text = " ".join(generate_words(random.Random(18), 100_000))
    rows = [
        *TEXTS.items(),
        (0, TEXTS[0]),
        (None, TEXTS[1]),
        (99, long_text),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    docs_df = corpus(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    doc_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(stage(spark, docs_df, folder), "doc_id")
    ]
    assert doc_ids.count(0) == (1 if name == "minhash_near_dedup" else 2)
    assert {None, 99} <= set(doc_ids)
    assert {100, 101} & set(doc_ids) == (
        set() if name == "quality_classifier" else {100, 101}
    )
    assert stage(spark, docs_df.limit(0), folder).collect() == []
