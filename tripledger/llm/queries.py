"""Queries that run each corpus operator on a full table. Each takes ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``. Long outputs are reported as digests so that runs are easy to compare.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import tokens
from tripledger.llm.language import fit_language_model, predict_language
from tripledger.llm.leaks import find_leaks
from tripledger.llm.lines import drop_common_lines
from tripledger.llm.minhash import MinHash
from tripledger.llm.near_copies import group_near_duplicates
from tripledger.llm.neighbours import build_index, nearest_neighbours
from tripledger.llm.passages import drop_repeated_passages
from tripledger.llm.personal_data import find_personal_data
from tripledger.llm.quality import QUALITY_THRESHOLD, fit_quality_model, predict_quality
from tripledger.llm.shards import assign_shards
from tripledger.runtime import materialize
from tripledger.sources.dataset import table_path

_NUM_SHARDS = 40
_RECORD_OVERHEAD_BYTES = 16
_NUM_NEIGHBOURS = 20
_QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    round_trip = tokens.round_trip(spark, tokens.Vocabulary.load(), "text")
    digests_udf = F.arrow_udf(
        _compute_token_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", digests_udf(round_trip).alias("digests")).select(
        "doc_id", "digests.*"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, keeping identical texts adjacent."""
    size = F.zeroifnull(F.octet_length("text")).cast("long") + _RECORD_OVERHEAD_BYTES
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        F.crc32(_null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
    )
    sort_keys = {"key": F.col("key"), "tie_break": F.col("doc_id")}
    assigned = assign_shards(
        materialize(records), _NUM_SHARDS, size=F.col("size"), **sort_keys
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = predict_quality(spark, model, "text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0)
    return nearest_neighbours(build_index(vectors), queries, _NUM_NEIGHBOURS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches and minimum edit distance."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.min("edits").alias("fewest_edits"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("items").alias("contaminated"),
            F.zeroifnull(F.array_size("items")).cast("long").alias("n_items"),
            F.concat_ws(",", F.col("items").cast("array<string>")).alias("items"),
            "fewest_edits",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    prediction = predict_language(
        spark, fit_language_model(docs.filter(~held_out)), "text"
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated 20-word passages; return word counts and a digest of each remaining text."""
    deduplicated = drop_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(_null_to_empty("text"), r"\s{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by many documents; return counts and a digest of each remaining text."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(_null_to_empty("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _null_to_empty(text_col: str) -> Column:
    return F.coalesce(text_col, F.lit(""))


def _compute_token_digests(coded: pa.Array) -> pa.Array:
    id_lists, decoded = coded.flatten()
    packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
    texts = decoded.cast(pa.binary()).to_pylist()
    fields = {
        "n_tokens": id_lists.value_lengths().cast(pa.int64()),
        "ids_sha256": pa.array([hashlib.sha256(ids).hexdigest() for ids in packed]),
        "decoded_sha256": pa.array(
            [hashlib.sha256(text).hexdigest() for text in texts]
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
