"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of character n-grams, up to a maximum
length, that two texts share, normalized so that self-similarity is 1. The Nyström approximation
evaluates the kernel against only a small set of landmark texts. A one-vs-rest regression per
language is then fitted on those kernel values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.arrays import offsets, matrix_to_list_array, to_strings
from tripledger.llm.sampling import sample_training_data
from tripledger.llm.workers import model_udf

UNDETERMINED = "und"

_HASH_BITS = 16
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Landmarks:
    """Hashed n-gram features of the landmark texts.

    ``spectra`` has one unit-norm column per landmark and one row per hash bucket in ``slots``.
    """

    longest_gram: int
    slots: np.ndarray
    spectra: np.ndarray

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Compute the kernel matrix between ``texts`` and the landmarks."""
        features = _hash_ngram_features(texts, self.longest_gram)
        norms = np.sqrt([np.count_nonzero(row) for row in features])
        return (
            features.take(self.slots, axis=1).astype(np.float32)
            @ self.spectra
            / norms[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per landmark and one column per language."""

    landmarks: Landmarks
    languages: list[str]
    weights: np.ndarray

    def predictions(self, texts: pa.Array) -> pa.StructArray:
        decoded = to_strings(texts)
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [
            i for i, text in enumerate(decoded) if any(map(str.isalpha, text))
        ]
        if valid_rows and self.languages:
            class_scores = (
                self.landmarks.kernel([decoded[i] for i in valid_rows]) @ self.weights
            )
            langs[valid_rows] = np.array(self.languages, object)[
                class_scores.argmax(axis=1)
            ]
            scores[valid_rows] = class_scores.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 8_000,
    landmark_count: int = 256,
    longest_gram: int = 3,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a classifier on the ``text`` and ``lang`` of at most ``max_examples`` documents.

    The sample is balanced across languages, and its first examples are used as landmarks. Rows with
    a null ``doc_id`` or ``lang`` and texts without letters are ignored; duplicate rows count once.
    N-grams are hashed into 65,536 buckets, which with ``landmark_count`` bounds the model size.
    """
    spark = docs.sparkSession
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = sample_training_data(docs, labels, max_examples, balanced=True)
    sample = sample.filter(F.col("text").rlike(r"\p{L}"))
    landmarks = _build_landmarks(sample, landmark_count, longest_gram)
    if not landmarks.spectra.size:
        return LanguageModel(landmarks, [], np.empty((0, 0)))

    kernel_udf = model_udf(spark, landmarks, _compute_kernel_rows, "array<float>")
    table = sample.select("draw", "label", kernel_udf("text").alias("kernel")).toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    languages, label_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    kernel_matrix = (
        table["kernel"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )

    # After whitening with the inverse square root of the landmark Gram matrix, inner products
    # approximate the full kernel, and kernel ridge regression reduces to ordinary ridge regression.
    eigvals, eigvecs = np.linalg.eigh(
        (landmarks.spectra.T @ landmarks.spectra).astype(float)
    )
    above_tolerance = eigvals > 1e-6 * eigvals[-1]
    whitening = eigvecs[:, above_tolerance] / np.sqrt(eigvals[above_tolerance])
    features = kernel_matrix @ whitening
    regularized_gram = features.T @ features + ridge * np.eye(features.shape[1])
    coefs = np.linalg.solve(
        regularized_gram, features.T @ np.eye(len(languages))[label_indices]
    )
    return LanguageModel(landmarks, languages.tolist(), whitening @ coefs)


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a struct with the predicted ``lang`` of the whole text and its ``score`` in [0, 1].

    Ties are broken alphabetically. Null texts and texts without letters get ``und`` with score 0,
    as does every text if the model had no training data. Each row is scored on its text alone, in
    a single pass without a shuffle.
    """
    return model_udf(
        spark, model, LanguageModel.predictions, "lang string, score double"
    )(text)


def _build_landmarks(sample: DataFrame, count: int, longest_gram: int) -> Landmarks:
    pack_udf = model_udf(
        sample.sparkSession, longest_gram, _pack_ngram_features, "binary"
    )
    rows = (
        sample.orderBy("draw", "label").limit(count).select(pack_udf("text")).collect()
    )
    packed_bits = np.frombuffer(b"".join(sorted(row[0] for row in rows)), np.uint8)
    features = np.unpackbits(packed_bits).reshape(-1, _NUM_HASH_BUCKETS)
    used_buckets = np.flatnonzero(features.any(axis=0))
    spectra = features[:, used_buckets].T.astype(np.float32)
    return Landmarks(longest_gram, used_buckets, spectra / np.sqrt(spectra.sum(axis=0)))


def _pack_ngram_features(longest_gram: int, texts: pa.Array) -> pa.Array:
    packed_bits = np.packbits(
        _hash_ngram_features(to_strings(texts), longest_gram), axis=1
    )
    return pa.array(map(bytes, packed_bits), pa.binary())


def _compute_kernel_rows(landmarks: Landmarks, texts: pa.Array) -> pa.ListArray:
    return matrix_to_list_array(landmarks.kernel(to_strings(texts)).astype(np.float32))


def _hash_ngram_features(texts: list[str], longest_gram: int) -> np.ndarray:
    """Return a boolean matrix marking the hash buckets of each lowercased text's n-grams."""
    padded = [f" {text.lower()} " for text in texts]
    lengths = [len(text) for text in padded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_starts = np.repeat(np.arange(len(texts)) * _NUM_HASH_BUCKETS, lengths)
    text_ends = offsets(lengths)[1:]

    features = np.zeros(len(texts) * _NUM_HASH_BUCKETS + 1, bool)
    hashes = np.ones(len(code_points), np.uint32)
    for char_offset in range(min(longest_gram, len(code_points))):
        hashes[: len(code_points) - char_offset] += code_points[char_offset:]
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> 15
        flat_indices = row_starts + (hashes >> (32 - _HASH_BITS))
        # Map n-grams that cross a text boundary to the trailing sentinel element, dropped below.
        for end_offset in range(1, char_offset + 1):
            flat_indices[np.maximum(text_ends - end_offset, 0)] = -1
        features[flat_indices] = True
    return features[:-1].reshape(-1, _NUM_HASH_BUCKETS)
