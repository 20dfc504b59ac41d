"""Top-k selection, globally or per group, and ordered deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(metric: str, tie_break: str) -> list[Column]:
    """Return the ranking sort order: ``metric`` descending, ``tie_break`` ascending, nulls last."""
    return [F.desc(metric), F.asc_nulls_last(tie_break)]


def top_k(df: DataFrame, metric: str, tie_break: str, k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps a heap of ``k`` rows, which avoids a full sort."""
    return df.orderBy(ranking_order(metric, tie_break)).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle as well (``WindowGroupLimit``), so a group of any
    size shuffles at most ``k`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def dedup_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``, unlike ``dropDuplicates``."""
    return top_k_per_group(df, keys, order, 1, "_place").drop("_place")
