"""Projections, filters and unions that handle schema drift."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tripledger.functions.text import NULL_TOKENS


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def columns_to_ddl(fields: Iterable[StructField]) -> str:
    """Format ``fields`` as a DDL column list."""
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream operations.

    Catalyst inlines an ordinary column's expression into every filter on it, including the null
    checks it infers for joins. It does not inline generator output.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def select_required_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, raising a single error that lists any missing ones."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")
    return df.select(*map(quoted, columns))


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, skipping any that are missing."""
    existing = set(df.columns)
    return df.select(*(quoted(name) for name in columns if name in existing))


def resolve_column(
    df: DataFrame, target: str, aliases: Sequence[str] = (), default: str | None = None
) -> DataFrame:
    """Coalesce string column ``target``, ``aliases`` and ``default``, skipping missing columns."""
    existing = [quoted(name) for name in (target, *aliases) if name in df.columns]
    return df.withColumn(target, F.coalesce(*existing, F.lit(default).cast("string")))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with any null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(~any_null(columns))


def any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda left, right: left | right, map(F.isnull, columns))


def replace_null_tokens(
    df: DataFrame, columns: Iterable[str], tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace values that exactly match one of ``tokens`` with null."""
    tokens_sql = ", ".join(map(literal, tokens))
    return df.withColumns(
        {
            c: F.expr(f"if({quoted(c)} IN ({tokens_sql}), NULL, {quoted(c)})")
            for c in columns
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, prepending each DataFrame's key as ``label_col``."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
