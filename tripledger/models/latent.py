"""Latent semantic analysis by subspace iteration, for vocabularies of any size.

Each document is a row with ``slots`` (hashed term indices), their ``values`` and a ``weight``. The
full document-term matrix is never materialized: each step multiplies it by a narrow, fixed-size
basis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.runtime import prepare_workers

NUM_HASH_FEATURES = 1 << 17

_POWER_ITERATIONS = 5


def fit_latent_components(
    documents: DataFrame, num_components: int, smoothing: float
) -> np.ndarray:
    """Return the top ``num_components`` term co-occurrence components, one row per hash index.

    Each term is scaled by the inverse square root of its weighted document frequency, so rare or
    briefly described topics yield components as strong as common ones. ``smoothing`` is added to
    that frequency to keep terms that occur only once from forming their own components.
    """
    prepare_workers(documents.sparkSession)
    term_weights = (
        documents.select(F.explode("slots").alias("slot"), "weight")
        .groupBy("slot")
        .sum("weight")
    )
    indices, weights = (column.to_numpy() for column in term_weights.toArrow().columns)
    scale = np.zeros((NUM_HASH_FEATURES, 1))
    scale[indices, 0] = 1 / np.sqrt(weights + smoothing)

    active_indices = np.sort(indices)
    product = np.random.default_rng(0).standard_normal(
        (len(active_indices), 3 * num_components)
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.zeros((NUM_HASH_FEATURES, min(product.shape)))
        basis[active_indices] = np.linalg.qr(product).Q
        product = (scale * _multiply_gram_matrix(documents, scale * basis))[
            active_indices
        ]
    _, eigenvectors = np.linalg.eigh(basis[active_indices].T @ product)
    return scale * (basis @ eigenvectors[:, -num_components:])


def project_onto_components(documents: DataFrame, components: np.ndarray) -> DataFrame:
    """Add ``coordinates``, the projection of each document onto ``components``."""
    components_bc = documents.sparkSession.sparkContext.broadcast(
        _pack_nonzero_rows(components)
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = _SparseBatch(batch, components_bc.value[0]).times(
                components_bc.value[1]
            )
            yield batch.append_column(
                "coordinates", pa.array(list(coordinates), pa.list_(pa.float64()))
            )

    placeholder = F.lit(None).cast("array<double>")
    return documents.mapInArrow(
        project, documents.withColumn("coordinates", placeholder).schema
    )


def _multiply_gram_matrix(documents: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply the weighted Gram matrix of the terms by ``basis``."""
    basis_bc = documents.sparkSession.sparkContext.broadcast(_pack_nonzero_rows(basis))
    width = basis.shape[1]
    sum_cols = [f"sum_{column}" for column in range(width)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active_indices, basis_rows = basis_bc.value
        sums = np.zeros(basis_rows.shape)
        for batch in batches:
            matrix = _SparseBatch(batch, active_indices)
            sums += matrix.transposed_times(
                matrix.times(basis_rows) * batch["weight"].to_numpy()[:, None]
            )
        is_nonzero = sums.any(axis=1)
        yield pa.record_batch(
            [active_indices[is_nonzero], *sums[is_nonzero].T], ["slot", *sum_cols]
        )

    schema = ", ".join(["slot bigint", *(f"{name} double" for name in sum_cols)])
    partial_sums = documents.select("slots", "values", "weight").mapInArrow(
        sum_partition, schema
    )
    indices, *sums = partial_sums.groupBy("slot").sum(*sum_cols).toArrow().columns
    product = np.zeros(basis.shape)
    product[indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return product


def _pack_nonzero_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the nonzero rows, always including the last row."""
    active_indices = np.union1d(
        np.flatnonzero(matrix.any(axis=1)), [NUM_HASH_FEATURES - 1]
    )
    return active_indices, matrix[active_indices]


class _SparseBatch:
    """A batch of documents as a sparse matrix with one column per entry in ``active_indices``."""

    def __init__(self, batch: pa.RecordBatch, active_indices: np.ndarray) -> None:
        indices = batch["slots"].flatten().to_numpy()
        self._shape = len(batch), len(active_indices)
        self._rows = np.repeat(
            np.arange(len(batch)), batch["slots"].value_lengths().to_numpy()
        )
        self._columns = np.searchsorted(active_indices, indices)
        self._values = batch["values"].flatten().to_numpy() * (
            active_indices[self._columns] == indices
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        return self._product(self._rows, self._columns, dense, self._shape[0])

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        return self._product(self._columns, self._rows, dense, self._shape[1])

    def _product(
        self,
        output_indices: np.ndarray,
        input_indices: np.ndarray,
        dense: np.ndarray,
        size: int,
    ) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(output_indices, self._values * column[input_indices], size)
                for column in dense.T
            ]
        )
