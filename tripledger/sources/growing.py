"""Data skipping and compaction that keep batch cost independent of the number of prior batches.

An incrementally loaded table gains one part per batch, sorted by an integer key. Each batch reads
only the key ranges it touches, and small parts are compacted before they accumulate.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PARTS = 6

_MAX_RANGES = 24


def build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering every ``key`` in ``batch_df``, for Parquet data skipping.

    A single outlier would make one min/max range unselective. Keys are therefore bucketed by the
    order of magnitude of their distance from the median, which yields few buckets regardless of
    the key count, and the widest gaps between buckets are excluded.
    """
    keys_df = batch_df.select(F.col(key).alias("key"))
    median = keys_df.agg(F.approx_percentile("key", 0.5, 100)).scalar()
    distance = F.col("key").cast("double") - median
    magnitude = F.signum(distance) * F.ceil(F.log2(F.abs(distance) + 1))
    buckets = keys_df.groupBy(magnitude).agg(F.min("key"), F.max("key")).collect()

    spans = sorted((low, high) for _, low, high in buckets if low is not None)
    gaps = [(prev_span[1], next_span[0]) for prev_span, next_span in pairwise(spans)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(sum(widest_gaps, (spans[0][0], spans[-1][1]))) if spans else []
    ranges = (
        F.col(key).between(low, high) for low, high in zip(bounds[::2], bounds[1::2])
    )
    return reduce(
        operator.or_,
        ranges,
        F.isnull(key) if len(spans) < len(buckets) else F.lit(False),
    )


def parts_to_merge(part_sizes: Mapping[int, int]) -> list[int]:
    """Return the ids of the parts to compact, if any, so one more fits within ``MAX_PARTS``.

    The newest parts are selected first. An older part is included only once their combined size
    reaches its own, so larger parts are rewritten progressively less often.
    """
    remaining = sorted(part_sizes)
    if len(remaining) < MAX_PARTS:
        return []
    selected = [remaining.pop() for _ in range(len(remaining) - MAX_PARTS + 2)]
    while remaining and part_sizes[remaining[-1]] <= sum(map(part_sizes.get, selected)):
        selected.append(remaining.pop())
    return sorted(selected)
