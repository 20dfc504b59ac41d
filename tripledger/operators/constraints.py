"""Integrity constraint checks that return the violating rows.

Parquet tables do not enforce keys, check constraints or column lengths. The caller decides whether
to report violations, quarantine them or fail.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.parsing import is_amount, signed_amount
from tripledger.operators.columns import any_null, drop_null_rows, union_all
from tripledger.operators.joins import salted_join


class Rule(NamedTuple):
    """A column constraint, violated when ``broken`` is true. As in SQL, a null result passes."""

    column: str
    problem: str
    broken: Column


def not_null(column: str) -> Rule:
    return Rule(column, "not_null", F.isnull(column))


def non_negative(column: str) -> Rule:
    """Require the parsed amount to be non-negative after rounding."""
    value = F.col(column)
    return Rule(column, "negative", value.contains("-") & (signed_amount(value) < 0))


def max_length(column: str, max_code_points: int) -> Rule:
    return Rule(column, "too_long", F.length(column) > max_code_points)


def magnitude_below(column: str, limit: int) -> Rule:
    """Require the parsed amount's absolute value to be below ``limit`` after rounding."""
    value = F.col(column)
    # Only long strings or those with an exponent can be out of range, so most values skip parsing.
    may_overflow = (
        (F.octet_length(value) >= len(str(limit)))
        | value.contains("e")
        | value.contains("E")
    )
    is_too_large = F.coalesce(F.abs(signed_amount(value)) >= limit, is_amount(value))
    return Rule(column, "out_of_range", may_overflow & is_too_large)


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule violation, adding ``column_name``, ``problem`` and ``cell``."""
    failed_rule_indices = F.array(
        *(F.when(rule.broken, index) for index, rule in enumerate(rules))
    )
    violations = df.withColumn("_rule", F.explode(failed_rule_indices)).filter(
        F.isnotnull("_rule")
    )
    return violations.withColumns(
        {
            "column_name": F.get(F.lit([rule.column for rule in rules]), "_rule"),
            "problem": F.get(F.lit([rule.problem for rule in rules]), "_rule"),
            "cell": F.get(
                F.array(*(F.col(rule.column).cast("string") for rule in rules)), "_rule"
            ),
        }
    ).drop("_rule")


def check_unique(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return all rows with a duplicate key, counted in ``copies``. Keys with a null are ignored."""
    non_null_df = drop_null_rows(df, keys)
    duplicate_keys = (
        non_null_df.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return salted_join(non_null_df, duplicate_keys, keys, spread_by=row_id)


def check_primary_key(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return rows with a duplicate key or a null key column, adding ``problem`` and ``copies``."""
    duplicates_df = check_unique(df, keys, row_id).withColumn(
        "problem", F.lit("duplicate_key")
    )
    null_keys_df = df.filter(any_null(keys)).withColumn("problem", F.lit("null_key"))
    return union_all([duplicates_df, null_keys_df])


def check_foreign_key(
    child: DataFrame, parent: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Return ``child`` rows with no matching key in ``parent``. Keys with a null are ignored."""
    parent_keys = parent.select(*keys).distinct()
    return salted_join(
        drop_null_rows(child, keys), parent_keys, keys, "left_anti", spread_by=row_id
    )
