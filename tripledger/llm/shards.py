"""Range partitioning of records into shards of nearly equal size, with no Python tasks.

Records are ordered by a key and a tie-break. Splitters at the quantiles of a size-weighted sample
partition them into many more ranges than there are shards. Exact range sizes are then computed,
and oversized ranges are resampled and split again. A shard consists of consecutive whole ranges.

Only splitters and one statistics row per range are collected to the driver. Their number scales
with the number of shards and shuffle partitions, not with the number of records.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripledger.llm.sampling import uniform
from tripledger.runtime import materialize, get_shuffle_partitions

Splitter = tuple[int, int]
"""The inclusive upper bound of a range, as (key, tie-break)."""

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_RANGES_PER_SHARD = 16
_MIN_PIECES = 64
_SAMPLES_PER_PIECE = 8
_OVERSIZE_FACTOR = 4


def assign_shards(
    records: DataFrame,
    num_shards: int,
    *,
    key: Column,
    tie_break: Column,
    size: Column,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` in that shard, both zero-based in key order.

    ``key``, ``tie_break`` and ``size`` are integers. A shard's size deviates from the mean by at
    most the largest record or ``tolerance`` times the mean, whichever is greater. Records with the
    same key share a shard unless their total size exceeds that margin, in which case they are split
    by tie-break.

    Null keys and tie-breaks sort first, and a size that is null or below 1 counts as 1. Records
    with the same key and tie-break share a shard and get consecutive slots. Small inputs may leave
    some shards empty. Existing ``shard`` or ``slot`` columns are overwritten; all others are kept.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    position = F.struct(
        F.coalesce(key.cast("long"), F.lit(_LOWEST)).alias("key"),
        F.coalesce(tie_break.cast("long"), F.lit(_LOWEST)).alias("tie"),
    ).alias("position")
    weight = F.greatest(size.cast("long"), F.lit(1)).alias("size")
    splitters, range_stats = _cut(
        materialize(records.select(position, weight)), num_shards, tolerance
    )

    shard, first_slot = _assign_ranges_to_shards(
        range_stats, len(splitters) + 1, num_shards
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("position")) - 1
    )
    assigned = (
        records.select(F.struct("*").alias("record"), position)
        .withColumn("range", _find_range_id(splitters))
        .withColumns({"shard": shard.cast("int"), "slot": first_slot + index_in_range})
    )
    record = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    return assigned.select(record.alias("record")).select("record.*")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet to a new directory, partitioned by shard.

    Each file holds consecutive slots in order, and a large shard is written by several tasks.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _cut(
    weights: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[Splitter], list[Row]]:
    """Split until no range is oversized; return the splitters and stats of non-empty ranges."""
    target_ranges = max(
        _RANGES_PER_SHARD * num_shards,
        _OVERSIZE_FACTOR * get_shuffle_partitions(weights.sparkSession),
    )
    splitters: list[Splitter] = []
    for attempt in count():
        with_range_ids = weights.withColumn("range", _find_range_id(splitters))
        range_stats = _collect_range_stats(with_range_ids)
        split_sizes = _find_oversized_ranges(
            range_stats, num_shards, target_ranges, tolerance
        )
        if not split_sizes:
            return splitters, range_stats
        quantiles = _sample_quantiles(with_range_ids, split_sizes, seed=attempt)
        splitters = sorted({*splitters, *_choose_splitters(quantiles, range_stats)})


def _array_literal(values: list, element_type: type = np.int64) -> Column:
    """Build a single array literal, which is faster to plan than one literal per value."""
    return F.lit(np.array(values, element_type))


def _find_range_id(splitters: list[Splitter]) -> Column:
    """Count the splitters below the row's ``position`` using binary search."""
    keys, ties = (
        _array_literal([splitter[i] for splitter in splitters]) for i in (0, 1)
    )
    strides = [1 << power for power in range(len(splitters).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        key = F.get(keys, index + stride - 1)
        tie = F.get(ties, index + stride - 1)
        row_key = F.col("position.key")
        row_tie = F.col("position.tie")
        precedes_row = (key < row_key) | ((key == row_key) & (tie < row_tie))
        return F.when(precedes_row, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _collect_range_stats(df: DataFrame) -> list[Row]:
    range_stats = df.groupBy("range").agg(
        F.count("*").alias("records"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        F.min("position.key").alias("low_key"),
        F.max("position.key").alias("high_key"),
        F.min("position.tie").alias("low_tie"),
        F.max("position.tie").alias("high_tie"),
    )
    return sorted(range_stats.collect())


def _find_oversized_ranges(
    range_stats: list[Row], num_shards: int, target_ranges: int, tolerance: float
) -> dict[int, float]:
    """Return the target split size for each range that needs splitting, keyed by range id.

    A range is oversized if it is too large for one task, or if it crosses a shard boundary and
    exceeds the tolerance.
    """
    total_size = sum(stats.size for stats in range_stats)
    max_record_size = max((stats.largest for stats in range_stats), default=0)
    split_sizes, offset = {}, 0
    for stats in range_stats:
        crosses_boundary = (
            offset * num_shards // total_size
            != (offset + stats.size - 1) * num_shards // total_size
        )
        size_limit = _OVERSIZE_FACTOR * total_size / target_ranges
        if crosses_boundary:
            size_limit = min(size_limit, tolerance * total_size / num_shards)
        has_single_key = stats.low_key == stats.high_key
        is_splittable = not has_single_key or (
            stats.low_tie < stats.high_tie and stats.size > max_record_size
        )
        if is_splittable and stats.size > size_limit:
            split_sizes[stats.range] = stats.size / max(
                _MIN_PIECES, math.ceil(target_ranges * stats.size / total_size)
            )
        offset += stats.size
    return split_sizes


def _sample_quantiles(
    df: DataFrame, split_sizes: dict[int, float], seed: int
) -> list[Row]:
    """Return sampled records where a range's cumulative size crosses a multiple of its split size.

    Records are sampled with probability proportional to size, then weighted by the sampling
    interval or their own size, whichever is greater.
    """
    sizes_by_range = [
        split_sizes.get(range_id, math.inf) for range_id in range(max(split_sizes) + 1)
    ]
    split_size = F.get(_array_literal(sizes_by_range, float), "range")
    sample_interval = split_size / _SAMPLES_PER_PIECE
    sampled = df.filter(
        uniform("position", F.lit(seed)) * sample_interval < F.col("size")
    )
    sampled_positions = sampled.groupBy("range", "position").agg(
        F.sum("size").alias("size")
    )
    weight = F.greatest("size", sample_interval)
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy("range").orderBy("position")
    )
    crossings = (
        F.floor(cumulative_weight / split_size)
        - F.floor((cumulative_weight - weight) / split_size)
    ).alias("passed")
    quantiles = (
        sampled_positions.select("range", "position.*", crossings)
        .filter("passed > 0")
        .collect()
    )
    # Sampling can miss a range made up of a few heavily duplicated records; split it at its end.
    missed_ranges = split_sizes.keys() - {quantile.range for quantile in quantiles}
    return quantiles + [
        Row(range=range_id, key=_HIGHEST, tie=_HIGHEST, passed=1)
        for range_id in missed_ranges
    ]


def _choose_splitters(quantiles: list[Row], range_stats: list[Row]) -> set[Splitter]:
    """Choose splitters between keys, or between tie-breaks if a range has only one key."""
    stats_by_range = {stats.range: stats for stats in range_stats}
    splitters, crossings_by_key = set(), Counter()
    for range_id, key, tie, crossings in quantiles:
        stats = stats_by_range[range_id]
        if stats.low_key == stats.high_key:
            splitters.add((stats.low_key, min(tie, stats.high_tie - 1)))
            continue
        splitters.add((min(key, stats.high_key - 1), _HIGHEST))
        crossings_by_key[key] += crossings
        if crossings_by_key[key] > 1 and key > stats.low_key:
            splitters.add((key - 1, _HIGHEST))
    return splitters


def _assign_ranges_to_shards(
    range_stats: list[Row], num_ranges: int, num_shards: int
) -> tuple[Column, Column]:
    """Return columns for the shard containing each range's midpoint and the range's first slot."""
    total_size = sum(stats.size for stats in range_stats)
    offset = 0
    shard_row_counts = Counter()
    shard_by_range = [0] * num_ranges
    first_slot_by_range = [0] * num_ranges
    for stats in range_stats:
        shard = (2 * offset + stats.size) * num_shards // (2 * total_size)
        shard_by_range[stats.range], first_slot_by_range[stats.range] = (
            shard,
            shard_row_counts[shard],
        )
        shard_row_counts[shard] += stats.records
        offset += stats.size
    return F.get(_array_literal(shard_by_range), "range"), F.get(
        _array_literal(first_slot_by_range), "range"
    )
