"""Additive aggregates (tallies): a ``row_count`` and an exact ``amount_sum`` per ``subject``.

Grouped counts, sums and means can all be derived from a tally. Unlike means, tallies can be merged
across batches or across spellings of a name. A null subject forms its own group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.money import SUM_TYPE, mean_amount, money_sum
from tripledger.functions.text import fold
from tripledger.operators.columns import union_all


def _sum_expressions() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        money_sum("amount_sum").alias("amount_sum"),
    ]


def tally(
    df: DataFrame,
    subject_col: str,
    amount_col: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Count rows and sum ``amount_col`` by ``subject_col``, optionally weighted by ``weight``."""
    row_weight = F.col(weight) if weight else F.lit(1)
    if amount_col:
        amount_sum = money_sum(F.col(amount_col) * row_weight if weight else amount_col)
    else:
        amount_sum = F.lit(None).cast(SUM_TYPE)
    return df.groupBy(F.col(subject_col).alias("subject")).agg(
        F.sum(row_weight).alias("row_count"), amount_sum.alias("amount_sum")
    )


def tally_mean() -> Column:
    """Return the mean amount of a tally row, rounded once to cents."""
    return mean_amount(F.col("amount_sum"), F.col("row_count"))


def merge_aggregates(
    tallies: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Sum ``tallies`` by ``keys`` and subject, dropping groups whose row count is zero."""
    return (
        union_all(tallies)
        .groupBy(*keys, "subject")
        .agg(*_sum_expressions())
        .filter("row_count != 0")
    )


def merge_normalized_subjects(tallies: DataFrame) -> DataFrame:
    """Merge subjects differing only in case, accents or padding, keeping the one sorting first."""
    grouped = tallies.groupBy(fold("subject").alias("folded"))
    return grouped.agg(F.min("subject").alias("subject"), *_sum_expressions()).drop(
        "folded"
    )


def count_children(children: DataFrame, join_key: str, subject_col: str) -> DataFrame:
    """Count the rows of ``children`` by ``join_key`` and ``subject_col``."""
    grouped = children.groupBy(
        F.col(join_key).alias("key"), F.col(subject_col).alias("subject")
    )
    return grouped.agg(F.count("*").alias("children"))


def aggregate_parent_child_join(
    parent_tally: DataFrame, child_counts: DataFrame
) -> DataFrame:
    """Aggregate a parent-child inner join by the child's subject, avoiding the join fan-out.

    The subject of ``parent_tally`` is the join key, and ``child_counts`` comes from
    ``count_children``. Even a heavily skewed key joins only once per distinct subject.
    """
    joined = child_counts.join(parent_tally.withColumnRenamed("subject", "key"), "key")
    weighted = joined.withColumns(
        {name: F.col(name) * F.col("children") for name in ("row_count", "amount_sum")}
    )
    return weighted.groupBy("subject").agg(*_sum_expressions())
