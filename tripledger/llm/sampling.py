"""Deterministic, size-limited sampling of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.runtime import materialize

MAX_CLASSES = 1_000


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, limit: int, *, balanced: bool = False
) -> DataFrame:
    """Sample up to ``limit`` documents, returning ``text``, ``label`` and ``draw``.

    Documents with the lowest ``draw`` are selected first. ``labels`` provides ``doc_id`` and
    ``label`` for a subset of ``docs``; rows with a null in either are ignored. ``balanced`` samples
    evenly across classes, so that rare classes are not underrepresented. Sampling runs on the ids,
    so only the selected texts are shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = dict(
        labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")

    # A row's draw estimates its rank, so most rows can be filtered out before the sort.
    population_size = F.lit(sum(class_counts.values()))
    if balanced and class_counts:
        population_size = F.map_from_arrays(
            F.lit(list(class_counts)), F.lit(list(class_counts.values()))
        )[F.col("label")]
    labels_with_draw = labels.withColumn("draw", uniform("doc_id") * population_size)
    candidates = (
        labels_with_draw.filter(F.col("draw") < 2 * limit + 100)
        .distinct()
        .orderBy("draw", "label")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(candidates.limit(limit)), "doc_id"
    )
    # Deduplicate to the minimum text per id, so that duplicate ids cannot exceed the limit.
    deduplicated = sampled_docs.groupBy("doc_id", "label", "draw").agg(
        F.min("text").alias("text")
    )
    return materialize(deduplicated.drop("doc_id"))
