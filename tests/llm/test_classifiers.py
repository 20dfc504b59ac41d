"""Test the quality and language classifiers on held-out data and against their definitions."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_words
from tripledger.llm import queries
from tripledger.llm.language import fit_language_model, predict_language
from tripledger.llm.quality import fit_quality_model, predict_quality
from tripledger.llm.sampling import sample_training_data

# Syllables used to generate each synthetic language.
LANGUAGE_SYLLABLES = {
    "aa": "ka lo mi ne",
    "bb": "стра вет ёж ни",
    "cc": "öl sch zu eit",
}
LABELS_SCHEMA = "doc_id long, quality int"


def test_training_sample_is_bounded_deterministic_and_optionally_balanced(spark):
    docs = corpus(spark, [(doc_id, str(doc_id)) for doc_id in range(3_000)] * 2)
    labels = docs.select("doc_id", (F.col("doc_id") < 100).alias("label"))
    sample = collect_sorted_rows(
        sample_training_data(docs, labels, 80), "text", "label"
    )
    assert len(set(sample)) == len(sample) == 80
    assert sample == collect_sorted_rows(
        sample_training_data(docs, labels.repartition(3), 80), "text", "label"
    )
    assert (
        25
        < sample_training_data(docs, labels, 80, balanced=True).where("label").count()
        < 55
    )


def copy_corpus_with_updates(sample_data, output_dir, table, column, doc_ids, value):
    """Copy the sample corpus, setting ``column`` of ``table`` to ``value`` for ``doc_ids``."""
    for name in ("documents", "labels"):
        pandas_df = pq.read_table(f"{sample_data}/{name}.parquet").to_pandas()
        if name == table:
            pandas_df.loc[pandas_df.doc_id.isin(doc_ids), column] = value
        pandas_df.to_parquet(output_dir / f"{name}.parquet")
    return str(output_dir)


def test_quality_model_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_data, tmp_path
):
    true_labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_data, "labels"), "doc_id", "quality"
        )
    )
    scored_rows = collect_sorted_rows(queries.quality_scores(spark, sample_data))
    predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in predictions
                    if true_labels[doc_id] == label
                ]
            )
            > 0.9
        )

    corrupted_dir = copy_corpus_with_updates(
        sample_data, tmp_path, "labels", "quality", predictions, 0
    )
    assert (
        collect_sorted_rows(queries.quality_scores(spark, corrupted_dir)) == scored_rows
    )


def test_quality_model_weights_neighbours_by_similarity_and_handles_edge_cases(spark):
    rng = random.Random(10)
    good_text = " ".join(generate_words(rng, 300))
    spam_text = "BUY!! NOW!! " * 100
    training_docs = corpus(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (2, spam_text),
            (3, spam_text),
            (4, None),
            (None, good_text),
        ],
    )
    labels = [(1, 1), (1, 1), (2, 0), (3, 1), (4, None), (9, 0), (None, 0), (4, 7)]
    model = fit_quality_model(
        training_docs, create_df(spark, LABELS_SCHEMA, labels), neighbours=1
    )
    assert sorted(model.labels) == [0, 1, 1]

    texts = [" ".join(generate_words(rng, 200_000)), spam_text, *EDGE_CASE_TEXTS]
    docs = corpus(spark, [*enumerate(texts), (None, spam_text)])
    scores = [
        row[1]
        for row in collect_sorted_rows(
            docs.select("doc_id", predict_quality(spark, model, "text"))
        )
    ]
    assert scores[:5] == [1, pytest.approx(0.5), 0, 0, 0]
    assert all(0 <= score <= 1 for score in scores) and scores[-1] == pytest.approx(0.5)


def test_quality_score_is_neutral_without_training_data(spark):
    model = fit_quality_model(corpus(spark, []), create_df(spark, LABELS_SCHEMA, []))
    score = predict_quality(spark, model, "text")
    assert collect_sorted_rows(corpus(spark, [(1, "text")]).select(score)) == [(0.5,)]
    assert corpus(spark, []).select(score).collect() == []


def test_language_model_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_data, tmp_path
):
    true_labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_data, "documents"), "doc_id", "lang"
        )
    )
    scored_rows = collect_sorted_rows(queries.document_languages(spark, sample_data))
    predictions = {
        doc_id: lang for doc_id, held_out, lang, _ in scored_rows if held_out
    }
    assert (
        np.mean([lang == true_labels[doc_id] for doc_id, lang in predictions.items()])
        > 0.97
    )

    corrupted_dir = copy_corpus_with_updates(
        sample_data, tmp_path, "documents", "lang", predictions, "xx"
    )
    rescored_rows = collect_sorted_rows(
        queries.document_languages(spark, corrupted_dir)
    )
    assert [row[:3] for row in rescored_rows] == [row[:3] for row in scored_rows]


def test_kernel_computes_normalized_ngram_overlap(spark):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    model = fit_language_model(
        corpus(spark, [(1, "Banana bänd")]).withColumn("lang", F.lit("aa"))
    )
    texts = ["", "nab", "bandana bandana", "BANANA BÄND"]
    landmark = extract_ngrams("Banana bänd")
    expected = [
        len(extract_ngrams(t) & landmark)
        / math.sqrt(len(extract_ngrams(t)) * len(landmark))
        for t in texts
    ]
    assert model.landmarks.kernel(texts)[:, 0] == pytest.approx(expected)


def test_language_model_learns_rare_language_and_handles_edge_cases(spark):
    rng = random.Random(11)

    def sample_text(lang, num_words=30):
        return " ".join(generate_words(rng, num_words, LANGUAGE_SYLLABLES[lang]))

    rows = [
        (doc_id, sample_text(lang), lang)
        for doc_id, lang in enumerate(["aa"] * 900 + ["bb"] * 90 + ["cc"] * 4)
    ]
    rows += [
        rows[0],
        (None, "x", "dd"),
        (-1, None, "dd"),
        (-2, "123", "dd"),
        (-3, "x", None),
    ]
    model = fit_language_model(
        create_df(spark, "doc_id long, text string, lang string", rows), max_examples=60
    )
    assert model.languages == list(LANGUAGE_SYLLABLES)

    texts = [
        sample_text("cc", 3),
        sample_text("aa"),
        "1 " * 400_000 + sample_text("bb"),
        *EDGE_CASE_TEXTS,
    ]
    docs = corpus(spark, [*enumerate(texts), (None, texts[0])])
    predictions = collect_sorted_rows(
        docs.select("doc_id", predict_language(spark, model, "text"))
    )
    assert [
        prediction.lang for _, prediction in predictions[:3] + predictions[-1:]
    ] == ["cc", "aa", "bb", "cc"]
    for sample_text, (_, prediction) in zip(texts, predictions):
        assert (prediction == ("und", 0)) == (
            not any(map(str.isalpha, sample_text or ""))
        )
        assert 0 <= prediction.score <= 1


def test_language_is_undetermined_without_training_data(spark):
    empty_df = corpus(spark, []).withColumn("lang", F.lit("aa"))
    prediction = predict_language(spark, fit_language_model(empty_df), "text")
    assert collect_sorted_rows(corpus(spark, [(1, "text")]).select(prediction)) == [
        (("und", 0),)
    ]
    assert empty_df.select(prediction).collect() == []
