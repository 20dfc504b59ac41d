"""Value counts and profiles of string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.columns import quoted


def count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count (``cells``) of each value (``cell``) per ``column_name``, including null.

    All columns share one scan and one shuffle, and frequent values are pre-aggregated map-side.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*map(quoted, columns))).alias("place", "cell")
    )
    counts = unpivoted.groupBy("place", "cell").agg(F.count("*").alias("cells"))
    return counts.select(
        F.get(F.lit(list(columns)), "place").alias("column_name"), "cell", "cells"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact null and distinct counts, maximum length and mode of each string column."""
    # Add a zero null count per column so that an empty table's columns still appear in the profile.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("cells")
    )
    counts = count_column_values(df, columns).unionByName(
        zero_counts, allowMissingColumns=True
    )
    is_not_null = F.isnotnull("cell")
    return counts.groupBy("column_name").agg(
        F.sum("cells").alias("row_count"),
        F.sum(F.when(~is_not_null, F.col("cells"))).alias("null_count"),
        F.count("cell").alias("distinct_count"),
        F.max(F.length("cell")).alias("max_length"),
        F.min(F.when(is_not_null, F.struct(-F.col("cells"), "cell")))["cell"].alias(
            "top_value"
        ),
        F.max(F.when(is_not_null, F.col("cells")).otherwise(0)).alias("top_count"),
    )
