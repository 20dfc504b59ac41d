"""Fuzzy matching of strings at edit distance 1 without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_by_single_edit(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Label the strings in a group that differ by one inserted, deleted or replaced code point.

    ``df`` must be unique on ``group_col`` and ``text_col``. The result repeats a row for each
    ``family`` it belongs to, and two rows share a family if and only if their edit distance is 1.
    A family is a pattern with one optional wildcard, such as ``rec?fe``, so it has at most one
    member per code point regardless of group size.

    A string of n code points matches 2n + 1 patterns. These are shuffled as hashes, and only the
    few shared patterns are joined back to their strings.
    """
    keyed = df.withColumn("_name", F.xxhash64(group_col, text_col))
    # Even wildcard positions fall between code points; odd positions replace one.
    position = F.col("_place")
    prefix = F.left(text_col, F.shiftright(position, 1))
    suffix = F.substr(text_col, F.shiftright(position + 1, 1) + 1)

    exploded = keyed.withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.length(text_col) * 2))
    )
    patterns = exploded.select(
        "_name", "_place", F.xxhash64(group_col, prefix, suffix).alias("_pattern")
    )
    member_count = F.count("*").over(Window.partitionBy("_pattern"))
    shared_patterns = patterns.withColumn("_members", member_count).filter(
        "_members > 1"
    )

    family = F.struct(group_col, prefix.alias("before"), suffix.alias("after"))
    return shared_patterns.join(keyed, "_name").select(
        *df.columns, family.alias("family")
    )
