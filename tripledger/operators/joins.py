"""Skew-resistant joins for data in which a few hot keys hold a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.operators.columns import union_all
from tripledger.runtime import materialize_bucketed, get_shuffle_partitions

HotKeys = Mapping[int, int]
"""Maps the hash of each hot key to its number of salt buckets."""

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 5
_SALT_BUCKETS_PER_TASK = 8
_SALT = "_salt"
_COPY = "_copy"


def filter_by_batch_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``history`` whose ``key`` occurs in ``batch``.

    An outer or anti join of a batch with a large history shuffles the entire history. Applying this
    semi join first lets Spark broadcast the batch's keys when they are small enough.
    """
    return history.join(batch.select(key).distinct(), key, "left_semi")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which keys would fill more than half of an average shuffle partition.

    There are at most two such keys per partition, regardless of the size of ``df``. The estimate
    is based on a sample; it affects only partitioning, never the join result.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample = df.sample(_SAMPLE_FRACTION, seed=0).select(F.xxhash64(*keys).alias("key"))
    top_keys = (
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(2 * num_partitions + 1)
    )
    key_counts = dict(top_keys.collect())
    sample_size = key_counts.pop(None, 0)
    return {
        key: math.ceil(_SALT_BUCKETS_PER_TASK * num_partitions * count / sample_size)
        for key, count in key_counts.items()
        if count >= max(_MIN_SAMPLE_HITS, sample_size / (2 * num_partitions))
    }


def salted_join(
    many: DataFrame,
    few: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join ``many``, which may have hot keys, to ``few``, which has few rows per key.

    Rows with a hot key are salted by the hash of ``spread_by``, and only their matching rows in
    ``few`` are replicated. AQE's skew join optimization cannot be relied on for this: it skips
    joins that reuse the shuffle of an aggregate, which ``few`` usually is.

    Pass ``hot`` to skip sampling ``many`` when its hot keys are known or cheaper to find elsewhere.
    ``also_on`` lists additional join keys that are ignored when detecting hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the rows that salting copies")
    hot = find_hot_keys(many, on) if hot is None else hot
    if not hot:
        return many.join(few, [*on, *also_on], how)

    num_salts = _parts(many, on, hot)
    salted = _add_salt(many, num_salts, spread_by)
    replicated = _replicate_per_salt(few, num_salts)
    return salted.join(replicated, [*on, *also_on, _SALT], how).drop(_SALT)


def with_group_minimum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    *,
    spread_by: str,
) -> DataFrame:
    """Add the minimum ``value`` over the rows with the same ``keys``, using null-safe equality.

    The rows are shuffled once. Hot keys are salted as in ``salted_join``, and each hot key's
    minimum is replicated to all of its salt buckets.
    """
    rows = df.withColumn(output_col, value)
    hot = find_hot_keys(df, keys)
    if not hot:
        return rows.withColumn(
            output_col, F.min(output_col).over(Window.partitionBy(*keys))
        )

    num_salts = _parts(df, keys, hot)
    minima = (
        rows.filter(num_salts > 1)
        .groupBy(*keys)
        .agg(F.min(output_col).alias(output_col))
    )
    replicated = _replicate_per_salt(minima, num_salts).withColumn(_COPY, F.lit(True))
    combined = union_all([_add_salt(rows, num_salts, spread_by), replicated])
    group_min = F.min(output_col).over(Window.partitionBy(*keys, _SALT))
    return (
        combined.withColumn(output_col, group_min)
        .filter(F.isnull(_COPY))
        .drop(_SALT, _COPY)
    )


class BucketedJoinSide:
    """The large, static side of a repeated join, salted and bucketed once by ``key``."""

    def __init__(self, many: DataFrame, key: str, spread_by: str, hot: HotKeys) -> None:
        self._on = [key, _SALT]
        self._parts = _parts(many, [key], hot)
        self._rows = materialize_bucketed(
            _add_salt(many, self._parts, spread_by), self._on
        )

    def join(self, few: DataFrame) -> DataFrame:
        """Inner join with ``few`` without shuffling the bucketed side."""
        return self._rows.join(_replicate_per_salt(few, self._parts), self._on).drop(
            _SALT
        )


def _parts(many: DataFrame, on: Sequence[str], hot: HotKeys) -> Column:
    """Return the number of salt buckets for each row's join key."""
    if not hot:
        return F.lit(1)
    # Equal keys of different types hash differently, so cast both sides to the types of ``many``.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(many.schema[name].dataType) for name in on)
    )
    salt_counts = F.map_from_arrays(
        F.lit(list(hot)).cast("array<bigint>"), F.lit(list(hot.values()))
    )
    return F.when(key_hash.isin(list(hot)), salt_counts[key_hash]).otherwise(1)


def _add_salt(many: DataFrame, num_salts: Column, spread_by: str) -> DataFrame:
    return many.withColumn(_SALT, F.pmod(F.xxhash64(spread_by), num_salts).cast("int"))


def _replicate_per_salt(few: DataFrame, num_salts: Column) -> DataFrame:
    return few.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
