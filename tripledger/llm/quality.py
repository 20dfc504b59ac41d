"""Text quality scoring with a weighted k-nearest-neighbours classifier.

Texts are compared in a latent semantic space: a truncated singular value decomposition of the
term counts of the labelled examples. Features are words, word shapes, and counts of new and
repeated phrases, because low-quality text differs in form as much as in vocabulary.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.arrays import enumerate_runs, to_list_array, offsets, is_run_start
from tripledger.llm.sampling import sample_training_data
from tripledger.llm.words import TokenizedTexts
from tripledger.llm.workers import model_udf

QUALITY_THRESHOLD = 0.5

# A word's shape is its length and the classes of its first and last byte. Class 0 is the default.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+-/<=>@\\^_|~",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        sum(n for n, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
_SHAPE_FEATURE_DIMS = (len(_BYTE_CLASSES) + 1, len(_BYTE_CLASSES) + 1, 12)
_PHRASE_WORDS = 3
_NEW_PHRASE = 0
_REPEATED_PHRASE = 1
_FIRST_SHAPE = 2
_WORD_FEATURE_OFFSET = _FIRST_SHAPE + int(np.prod(_SHAPE_FEATURE_DIMS))
_NUM_TERMS = _WORD_FEATURE_OFFSET + 1_024
_POWER_ITERATIONS = 4
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """``basis`` maps terms to the latent space, where ``examples`` are unit vectors."""

    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts by a cosine-weighted vote of their nearest training examples."""
        if not len(self.labels):
            return pa.array(np.full(len(texts), QUALITY_THRESHOLD))
        similarities = (
            _normalize_rows(_compute_term_weights(texts) @ self.basis) @ self.examples.T
        )
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
        text_idx, example_idx = np.nonzero(
            similarities >= np.maximum(kth_similarity - _EPSILON, _EPSILON)
        )
        weights = similarities[text_idx, example_idx]
        positive_weight = np.bincount(
            text_idx, weights * self.labels[example_idx], len(texts)
        )
        return pa.array(
            positive_weight
            / np.maximum(np.bincount(text_idx, weights, len(texts)), _EPSILON)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 5_000,
    dimensions: int = 64,
    neighbours: int = 5,
) -> QualityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to the binary ``quality`` in ``labels``.

    At most ``max_examples`` labelled documents are used, which bounds the model's size. Labels
    that are null, are neither 0 nor 1 or have no matching document are ignored. Duplicate labels
    count once, and a document with conflicting labels is an example of both classes.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    valid_labels = valid_labels.toDF("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    terms_udf = model_udf(
        docs.sparkSession,
        None,
        _compute_sparse_term_weights,
        "array<struct<at:int,weight:float>>",
    )
    sample = sample_training_data(docs, valid_labels, max_examples)
    table = sample.select("draw", "label", terms_udf("text").alias("terms")).toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])

    rows = table["terms"].combine_chunks()
    term_idx, weights = (field.to_numpy() for field in rows.flatten().flatten())
    matrix = np.zeros((len(rows), _NUM_TERMS), np.float32)
    matrix[rows.value_parent_indices().to_numpy(), term_idx] = weights
    basis = _compute_top_singular_vectors(matrix, dimensions)
    examples = _normalize_rows((matrix @ basis).astype(float))
    return QualityModel(
        basis.astype(float), examples, table["label"].to_numpy(), neighbours
    )


def predict_quality(
    spark: SparkSession, model: QualityModel, text: Column | str
) -> Column:
    """Return the cosine-weighted fraction of positive labels among a full text's nearest examples.

    All examples tied with the k-th neighbour are included. A text that is null, has no words or is
    similar to no example scores 0, and a model without examples scores every text 0.5. Rows are
    scored independently, in a single pass without a shuffle.
    """
    return model_udf(spark, model, QualityModel.scores, "double")(text)


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one L2-normalized row of square-root term frequencies per text."""
    words = TokenizedTexts(texts)
    text_idx, _ = enumerate_runs(words.counts)
    shape_idx = np.ravel_multi_index(
        (
            _BYTE_CLASS_LOOKUP[words.data[words.starts]],
            _BYTE_CLASS_LOOKUP[words.data[words.ends - 1]],
            words.ends - words.starts - 1,
        ),
        _SHAPE_FEATURE_DIMS,
        mode="clip",
    )
    word_bucket = (words.hashes % np.uint64(_NUM_TERMS - _WORD_FEATURE_OFFSET)).view(
        np.int64
    )
    flat_idx = text_idx * _NUM_TERMS + np.stack(
        [_FIRST_SHAPE + shape_idx, _WORD_FEATURE_OFFSET + word_bucket]
    )
    counts = np.bincount(flat_idx.ravel(), minlength=len(texts) * _NUM_TERMS).reshape(
        -1, _NUM_TERMS
    )

    text_idx, start = words.windows(_PHRASE_WORDS)
    hashes = words.window_hashes(_PHRASE_WORDS)[words.bounds[text_idx] + start]
    phrase_keys = np.sort(text_idx << 48 | (hashes >> 16).view(np.int64))
    is_new = is_run_start(phrase_keys)
    counts[:, _NEW_PHRASE] = np.bincount(text_idx[is_new], minlength=len(texts))
    counts[:, _REPEATED_PHRASE] = np.bincount(text_idx[~is_new], minlength=len(texts))
    return _normalize_rows(np.sqrt(counts))


def _compute_sparse_term_weights(_: None, texts: pa.Array) -> pa.ListArray:
    weights = _compute_term_weights(texts).astype(np.float32)
    text_idx, term_idx = np.nonzero(weights)
    entries = pa.StructArray.from_arrays(
        [term_idx.astype(np.int32), weights[text_idx, term_idx]], ["at", "weight"]
    )
    return to_list_array(offsets(np.count_nonzero(weights, axis=1)), entries)


def _compute_top_singular_vectors(
    matrix: np.ndarray, num_components: int
) -> np.ndarray:
    """Return the top right singular vectors as columns, via randomized SVD (Halko et al., 2011)."""
    subspace = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * num_components), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace)).Q
    return (
        subspace
        @ np.linalg.svd(matrix @ subspace, full_matrices=False).Vh[:num_components].T
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), _EPSILON)
