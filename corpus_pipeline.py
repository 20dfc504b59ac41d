"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. Stage logic depends only on ``doc_id`` and ``text``, long texts
are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import tokens
from tripledger.llm.leaks import drop_leaks
from tripledger.llm.lines import drop_common_lines, is_long_line
from tripledger.llm.near_copies import drop_near_duplicates
from tripledger.llm.quality import QUALITY_THRESHOLD, fit_quality_model, predict_quality
from tripledger.llm.queries import read_table
from tripledger.runtime import materialize

# Shorter fragments of a benchmark item could match a clean document by chance.
_MIN_REMAINING_WORDS = 8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    The model is trained on the ``documents`` table in ``sf_dir``, which the labels refer to, so
    ``docs`` may be a new batch. Rows are scored on text alone, regardless of id. If no document is
    labelled, all rows are kept.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(predict_quality(spark, model, "text") >= QUALITY_THRESHOLD)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop boilerplate lines and update ``n_chars``.

    Documents that contained only boilerplate are dropped. Rows with a null id or a null or empty
    text are unchanged, and duplicate rows count as one document.
    """
    deduped_df = drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("before"))
    )
    updated_row = F.col("before").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_dropped") > 0, length).otherwise(
            F.col("before.n_chars")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.select(updated_row.alias("after")).select("after.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (80% similarity on five-word shingles).

    Duplicate rows are kept once. Rows with a null id or no words are never near duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, or a fragment of one left by line deduplication.

    By this stage, a frequently leaked item has had its long inner lines removed as boilerplate,
    and possibly its first or last line too. Rows are matched on text alone, regardless of id; null
    and empty texts are kept.
    """
    lines = F.split("text", "\n")

    def should_keep_line(line: Column, index: Column) -> Column:
        return (index == 0) | (index == F.size(lines) - 1) | ~is_long_line(line)

    def has_enough_words(fragment: Column) -> Column:
        return F.regexp_count(fragment, F.lit(r"[\p{L}\p{N}]+")) >= _MIN_REMAINING_WORDS

    remaining_text = F.array_join(F.filter(lines, should_keep_line), "\n")
    fragments = F.filter(
        F.array(remaining_text, F.get(lines, 0), F.element_at(lines, -1)),
        has_enough_words,
    )
    variants = F.explode(F.array_append(fragments, F.col("text"))).alias("text")
    return drop_leaks(
        docs, read_table(spark, sf_dir, "benchmark").select("item_id", variants)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if decoding reproduces the text. Every row is encoded, regardless of id.
    A null text is treated as empty and has no tokens.
    """
    round_trip = tokens.round_trip(spark, tokens.Vocabulary.load(), "text")
    return docs.select("doc_id", "text", round_trip.alias("coded")).select(
        "doc_id",
        "coded.token_ids",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("minhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing the output of each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
