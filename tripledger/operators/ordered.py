"""Ordered calculations that never sort a whole table or group in a single task.

Rows are range-partitioned into buckets of roughly equal size. Each bucket is processed
independently, and a small per-bucket summary carries the result across bucket boundaries. The
boundaries are approximate quantiles: they affect task balance, not the result. Estimating them
takes an extra scan of the input, so ``materialize`` an input that is expensive to compute, or
pass a cheaper table to sample the boundaries from.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.operators.columns import union_all
from tripledger.runtime import materialize, pinned, get_shuffle_partitions

RANGE_BUCKET = "_slice"

_RANGE_BUCKETS_PER_TASK = 4
_MAX_RANGE_BUCKETS = 10_000
_SAMPLE_GROUPS_PER_RANGE = 20
_MIN_SAMPLE_GROUPS = 1_000


def estimate_range_boundaries(
    df: DataFrame, position: Column, parts: int
) -> list[float]:
    """Return ascending boundaries for at most ``parts`` balanced ranges of numeric ``position``.

    Rows are randomly assigned to a fixed number of groups and one row is sampled from each. Unlike
    a quantile sketch, this needs no final task to merge a large summary from every other task.
    """
    num_groups = max(_SAMPLE_GROUPS_PER_RANGE * parts, _MIN_SAMPLE_GROUPS)
    positions_df = df.select(
        position.cast("double").alias("position"),
        F.floor(F.rand(seed=1) * num_groups).alias("lot"),
        F.rand(seed=-1_000_000_007).alias("luck"),
    )
    samples = positions_df.groupBy("lot").agg(F.min_by("position", "luck")).collect()
    values = sorted(value for _, value in samples if value is not None)
    return sorted(
        {values[len(values) * part // parts] for part in range(1, parts) if values}
    )


def with_range_bucket(
    df: DataFrame, position: Column, cuts_from: DataFrame | None = None
) -> DataFrame:
    """Add ``RANGE_BUCKET``, a zero-based ID that is non-decreasing in the non-null ``position``."""
    num_buckets = min(
        _RANGE_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession),
        _MAX_RANGE_BUCKETS,
    )
    boundaries = estimate_range_boundaries(
        df if cuts_from is None else cuts_from, position, num_buckets
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_at",
        outputCol=RANGE_BUCKET,
    )
    bucketed_df = bucketizer.transform(df.withColumn("_at", position.cast("double")))
    return bucketed_df.withColumn(RANGE_BUCKET, F.col(RANGE_BUCKET).cast("int")).drop(
        "_at"
    )


def join_in_range_buckets(df: DataFrame, right_df: DataFrame, order: str) -> DataFrame:
    """Left join ``right_df`` on the unique numeric column ``order`` and add ``RANGE_BUCKET``.

    Both sides are co-partitioned by range bucket, so a subsequent ``running_total`` or
    ``with_surrogate_key`` on the same ``order`` needs no further shuffle.
    """
    combined_df = union_all(
        [
            df.withColumn("_note", F.lit(False)),
            right_df.withColumn("_note", F.lit(True)),
        ]
    )
    join_key_window = Window.partitionBy(RANGE_BUCKET).orderBy(order).rangeBetween(0, 0)
    right_cols = {
        name: F.max(name).over(join_key_window)
        for name in right_df.columns
        if name != order
    }
    bucketed_df = with_range_bucket(combined_df, F.col(order), cuts_from=df)
    return bucketed_df.withColumns(right_cols).filter(~F.col("_note")).drop("_note")


def _sum_preceding_buckets(bucketed_df: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all buckets before the row's own, using bucket totals."""
    totals = dict(bucketed_df.groupBy(RANGE_BUCKET).agg(F.sum(value)).collect())
    ordered_totals = (
        totals.get(bucket_id) or 0 for bucket_id in range(max(totals, default=0))
    )
    return F.get(F.lit(list(accumulate(ordered_totals, initial=0))), RANGE_BUCKET)


def running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order: str,
    cuts_from: DataFrame | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` over the unique numeric column ``order``.

    Bucket totals reuse the same shuffle as the result, so ``df`` is computed once. Estimating the
    boundaries scans it again unless ``cuts_from`` supplies a table with a similar distribution of
    ``order``. The output of ``join_in_range_buckets`` on ``order`` keeps its existing buckets.
    """
    if RANGE_BUCKET not in df.columns:
        df = with_range_bucket(df, F.col(order), cuts_from)
    running_window = (
        Window.partitionBy(RANGE_BUCKET)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_in_bucket = F.sum(F.coalesce(value, F.lit(0))).over(running_window)
    bucketed_df = pinned(df.withColumn(name, sum_in_bucket))
    total = _sum_preceding_buckets(bucketed_df, value) + F.col(name)
    return bucketed_df.withColumn(name, total).drop(RANGE_BUCKET)


def with_surrogate_key(
    df: DataFrame,
    name: str,
    order: str,
    cuts_from: DataFrame | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Prepend a gapless surrogate key from 1 to n, ordered by the unique numeric column ``order``.

    Rows that do not satisfy the ``only`` condition are kept, but are not counted and get a null key.
    """
    is_eligible = F.lit(True) if only is None else only
    numbered_df = running_total(df, name, is_eligible.cast("int"), order, cuts_from)
    return numbered_df.select(
        F.when(is_eligible, F.col(name)).alias(name), *df.drop(RANGE_BUCKET).columns
    )


def with_rank(
    df: DataFrame, name: str, metric: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add a global 1-based rank by ``metric`` descending, then ``tie_break`` ascending."""
    bucketed_df = with_range_bucket(df, -F.col(metric))
    order = [F.desc(metric), *map(F.asc_nulls_last, tie_break)]
    rank_in_bucket = F.rank().over(Window.partitionBy(RANGE_BUCKET).orderBy(*order))
    rank = _sum_preceding_buckets(bucketed_df, F.lit(1)) + rank_in_bucket
    return bucketed_df.withColumn(name, rank.cast("int")).drop(RANGE_BUCKET)


def build_version_history(
    df: DataFrame, key: str, order: str, tracked_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_cols`` into SCD Type 2 versions.

    Returns ``key``, ``version_no``, ``tracked_cols``, ``valid_from`` (the ``timestamp_col`` of the
    version's first row), ``valid_to`` (the next version's ``valid_from``) and ``row_count``.
    ``key`` must not be null and ``order`` must be a unique numeric column.

    Versions are detected per range bucket. Only the first and last in a bucket can be affected by
    other buckets, so only those go through a window partitioned by ``key`` alone.
    """
    runs_df = materialize(
        _collapse_runs_per_bucket(df, key, order, tracked_cols, timestamp_col)
    )
    is_first_run = F.col("_run") == 1
    is_last_run = F.col("_run") == F.col("_runs")
    state = F.struct(*tracked_cols)
    key_window = Window.partitionBy(key).orderBy(order)

    is_unchanged = state.eqNullSafe(F.lag(state).over(key_window))
    version_increment = F.when(is_first_run, (~is_unchanged).cast("int")).otherwise(
        F.col("_run") - 1
    )
    valid_to = F.when(is_last_run, F.lead("valid_from").over(key_window)).otherwise(
        F.col("valid_to")
    )
    boundary_runs_df = (
        runs_df.filter(is_first_run | is_last_run)
        .withColumns({"_opened": version_increment, "valid_to": valid_to})
        .withColumn("version_no", F.sum("_opened").over(key_window).cast("int"))
    )
    boundary_versions_df = boundary_runs_df.groupBy(
        key, "version_no", *tracked_cols
    ).agg(
        F.min_by("valid_from", order).alias("valid_from"),
        F.max_by("valid_to", order).alias("valid_to"),
        F.sum("row_count").alias("row_count"),
    )
    bucket_starts_df = boundary_runs_df.filter(
        is_first_run & (F.col("_runs") > 2)
    ).select(key, RANGE_BUCKET, "version_no")
    interior_versions_df = (
        runs_df.filter(~(is_first_run | is_last_run))
        .join(bucket_starts_df, [key, RANGE_BUCKET])
        .withColumn("version_no", F.col("version_no") + F.col("_run") - 1)
    )
    return boundary_versions_df.unionByName(
        interior_versions_df.select(boundary_versions_df.columns)
    )


def _collapse_runs_per_bucket(
    df: DataFrame, key: str, order: str, tracked_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return one row per run of equal values, numbered ``_run`` of ``_runs`` per key and bucket."""
    bucket_window = Window.partitionBy(key, RANGE_BUCKET)
    ordered_window = bucket_window.orderBy(order)
    state = F.struct(*tracked_cols)
    bucketed_df = with_range_bucket(
        df.select(key, order, *tracked_cols, F.col(timestamp_col).alias("valid_from")),
        df[order],
    )
    run_starts_df = bucketed_df.withColumns(
        {
            "_place": F.row_number().over(ordered_window),
            "_end": F.count("*").over(bucket_window) + 1,
            "_opens": ~state.eqNullSafe(F.lag(state).over(ordered_window)),
        }
    ).filter("_opens")
    return run_starts_df.withColumns(
        {
            "_run": F.row_number().over(ordered_window),
            "_runs": F.count("*").over(bucket_window),
            "valid_to": F.lead("valid_from").over(ordered_window),
            "row_count": F.coalesce(F.lead("_place").over(ordered_window), "_end")
            - F.col("_place"),
        }
    ).drop("_place", "_end", "_opens")
