"""Operators that parse string columns into typed columns and add derived columns."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripledger.functions.parsing import day_first_date, signed_amount, whole_number
from tripledger.operators.columns import with_columns_evaluated_once


def parse_date_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse day/month/year strings as dates. Invalid values become null; no rows are dropped."""
    return df.withColumns({name: day_first_date(F.col(name)) for name in columns})


def parse_money_columns(
    df: DataFrame, columns: Sequence[str], thousands: str | None = None
) -> DataFrame:
    """Parse decimal-comma strings as signed amounts. Invalid values become null."""
    return df.withColumns(
        {name: signed_amount(F.col(name), thousands) for name in columns}
    )


def fill_and_clip_lower(
    df: DataFrame, columns: Sequence[str], lower_bound: int = 0
) -> DataFrame:
    """Replace nulls and values below ``lower_bound`` with ``lower_bound``."""
    return df.withColumns(
        {name: F.greatest(name, F.lit(lower_bound)) for name in columns}
    )


def parse_required_key(df: DataFrame, source_col: str, key_col: str) -> DataFrame:
    """Parse ``source_col`` into integer ``key_col`` and drop rows without a valid key."""
    return with_columns_evaluated_once(
        df, {key_col: whole_number(F.col(source_col))}
    ).filter(F.isnotnull(key_col))


def derive_duration(
    df: DataFrame, output_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Add the days from ``start_col`` to ``end_col``: negative if swapped, 0 if either is null."""
    return df.withColumn(
        output_col, F.coalesce(F.datediff(end_col, start_col), F.lit(0)).cast("bigint")
    )


def derive_total(
    df: DataFrame,
    output_col: str,
    columns: Sequence[str],
    total_type: DecimalType,
    subtract_cols: Collection[str] = (),
) -> DataFrame:
    """Add the row-wise sum of ``columns``, negating those in ``subtract_cols``."""
    terms = [
        -F.col(column) if column in subtract_cols else F.col(column)
        for column in columns
    ]
    return df.withColumn(output_col, reduce(operator.add, terms).cast(total_type))
