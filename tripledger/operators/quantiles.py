"""Exact quantiles for groups of any size.

Spark's exact percentiles hold a group's distinct values in one task's memory. This module counts
the values first, then computes cumulative counts per range bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.operators.ordered import RANGE_BUCKET, with_range_bucket
from tripledger.runtime import materialize


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the cumulative frequency distribution of a numeric column in each group.

    Returns one row per group and distinct value, with ``rows`` (its frequency), ``rows_through``
    (rows with this or a smaller value) and ``group_rows``. Null keys form groups; null values are
    ignored. Group the result by ``keys`` and aggregate it with ``quantile``.
    """
    grouped = df.filter(F.isnotnull(value_col)).groupBy(
        F.struct(*keys).alias("_group"), value_col
    )
    counts = with_range_bucket(
        materialize(grouped.agg(F.count("*").alias("rows"))), F.col(value_col)
    )

    group_window = Window.partitionBy("_group")
    bucket_counts = counts.groupBy("_group", RANGE_BUCKET).agg(
        F.sum("rows").alias("rows")
    )
    offsets = bucket_counts.select(
        "_group",
        RANGE_BUCKET,
        (F.sum("rows").over(group_window.orderBy(RANGE_BUCKET)) - F.col("rows")).alias(
            "_before"
        ),
        F.sum("rows").over(group_window).alias("group_rows"),
    )
    local_sum = F.sum("rows").over(
        Window.partitionBy("_group", RANGE_BUCKET).orderBy(value_col)
    )
    return counts.join(offsets, ["_group", RANGE_BUCKET]).select(
        "_group.*",
        value_col,
        "rows",
        (F.col("_before") + local_sum).alias("rows_through"),
        "group_rows",
    )


def at_or_above_quantile(percent: int) -> Column:
    """Check whether a ``cumulative_counts`` row is at or above its group's ``percent`` quantile."""
    return F.col("rows_through") * 100 >= F.col("group_rows") * percent


def quantile(value: Column | str, percent: int) -> Column:
    """Aggregate ``cumulative_counts`` to the ceil(percent * n / 100)-th smallest of n values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.min(F.when(at_or_above_quantile(percent), value))
