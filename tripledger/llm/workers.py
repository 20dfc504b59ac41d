"""Arrow UDF wrapper for running this package's NumPy code on the executors."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.arrays import iter_chunk_slices
from tripledger.runtime import prepare_workers

Model = TypeVar("Model")


def model_udf(
    spark: SparkSession,
    model: Model,
    apply_fn: Callable[[Model, pa.Array], pa.Array],
    result_type: str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that runs ``apply_fn(model, values)`` on small chunks of a column.

    ``model`` is broadcast, so the caller must ensure that its size is bounded.
    """
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def apply_model(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                apply_fn(broadcast_model.value, values[chunk])
                for chunk in iter_chunk_slices(values)
            ]
        )

    return F.arrow_udf(apply_model, result_type)
