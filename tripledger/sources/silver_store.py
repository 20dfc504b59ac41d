"""Storage layout for silver tables, shared by refreshes, merges, backfills and streams.

Readers see only the silver columns. Hidden metadata columns record each row's raw source row, the
batch that wrote it, and whether it was inserted or updated. Tables are partitioned into segments so
that a write rewrites only the affected ones. A segment id encodes the write id, the trip start year
(0000 if unknown) and the part number within that year, e.g. 3 2025 07.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger.operators.columns import union_all
from tripledger.operators.joins import filter_by_batch_keys
from tripledger.runtime import materialize
from tripledger.schema import TRIPS, Feed
from tripledger.sources.growing import build_key_range_filter, parts_to_merge
from tripledger.sources.warehouse import Warehouse

_SEGMENT = "segment"
_METADATA_SCHEMA = (
    f"row_id bigint, source_batch string, change_kind string, {_SEGMENT} bigint"
)
_METADATA_COLUMNS = ("row_id", "source_batch", "change_kind", _SEGMENT)
_PARTS, _YEARS = 100, 10_000


class ReplacePolicy(Enum):
    """Condition under which an incoming row replaces the stored row for the same trip."""

    NEVER = "false"
    IF_EARLIER = "row_id < stored_row_id"
    IF_LATER = "row_id > stored_row_id"


@dataclass(frozen=True)
class SilverTable:
    """A feed's silver table. All writes expect cleaned rows that include ``row_id``."""

    warehouse: Warehouse
    feed: Feed

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.warehouse.exists(self._name):
            schema = StructType(
                [*self.feed.silver_schema, *StructType.fromDDL(_METADATA_SCHEMA)]
            )
            self.warehouse.create(self._name, schema, _SEGMENT, _METADATA_COLUMNS)

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``."""
        self._store(_mark_inserted(df, "refresh"), whole=True)

    def rebuild_year(self, trips_df: DataFrame, year: int) -> None:
        """Overwrite the trips that start in ``year`` with ``trips_df``.

        Other years' segments are rewritten only if a correction had moved one of these trips there.
        """
        self.create()
        trips_df = materialize(_mark_inserted(trips_df, "backfill"))
        year_segments = {
            n
            for n in self.warehouse.partitions(self._name)
            if n // _PARTS % _YEARS == year
        }
        other_segments = (
            _collect_segment_ids(self._stored_versions(trips_df)) - year_segments
        )
        self._store(
            self._patched(other_segments, trips_df), drop=year_segments | other_segments
        )

    def merge(
        self,
        df: DataFrame,
        source_batch: str,
        policy: ReplacePolicy = ReplacePolicy.NEVER,
    ) -> None:
        """Upsert ``df``: insert new rows and update matched rows according to ``policy``.

        The merge key is ``trip_id`` for trips and ``row_id`` otherwise, so the merge is idempotent.
        """
        df = _mark_inserted(df, source_batch)
        if not self.warehouse.partitions(self._name):
            self._store(df)
            return

        df, is_new = materialize(df), F.isnull(_SEGMENT)
        upserts_df = (
            df.join(self._stored_versions(df), self._identity, "left")
            .filter(is_new | F.expr(policy.value))
            .withColumn("change_kind", F.when(is_new, "inserted").otherwise("updated"))
        )
        to_rewrite = self._small_segments()
        if to_rewrite or policy is not ReplacePolicy.NEVER:
            upserts_df = materialize(upserts_df)
            to_rewrite |= _collect_segment_ids(upserts_df)
        self._store(
            self._patched(to_rewrite, upserts_df.select(df.columns)), drop=to_rewrite
        )

    @property
    def _name(self) -> str:
        return self.feed.silver_table

    @property
    def _identity(self) -> str:
        return "trip_id" if self.feed is TRIPS else "row_id"

    @property
    def _sort_key(self) -> str:
        return "trip_key" if self.feed is TRIPS else "row_id"

    def _stored_versions(self, df: DataFrame) -> DataFrame:
        key_filter = build_key_range_filter(df, self._sort_key)
        matched_df = filter_by_batch_keys(
            self.warehouse.stored(self._name).filter(key_filter), df, self._identity
        )
        return matched_df.select(
            self._identity, F.col("row_id").alias("stored_row_id"), _SEGMENT
        )

    def _small_segments(self) -> set[int]:
        """Return the segments of recent writes that are due for compaction into the next write."""
        sizes = self.warehouse.partition_bytes(self._name)
        bytes_by_write = Counter()
        for segment, size in sizes.items():
            bytes_by_write[_segment_write_id(segment)] += size
        writes_to_compact = parts_to_merge(bytes_by_write)
        return {
            segment
            for segment in sizes
            if _segment_write_id(segment) in writes_to_compact
        }

    def _patched(self, segments: Collection[int], df: DataFrame) -> DataFrame:
        """Union ``df`` with the unmatched rows of ``segments``, repartitioned to avoid small files."""
        if not segments:
            return df
        stored_df = self.warehouse.stored(self._name).filter(
            F.col(_SEGMENT).isin(sorted(segments))
        )
        unchanged_df = stored_df.join(df, self._identity, "left_anti").drop(_SEGMENT)
        return union_all([df, unchanged_df]).repartitionByRange(
            self._sort_key, "row_id"
        )

    def _store(
        self, df: DataFrame, drop: Collection[int] = (), whole: bool = False
    ) -> None:
        write_id = (
            _segment_write_id(max(self.warehouse.partitions(self._name), default=0)) + 1
        )
        base_id = write_id * _YEARS * _PARTS
        options = {"drop": drop, "whole": whole, "hidden": _METADATA_COLUMNS}
        if self.feed is not TRIPS:
            self.warehouse.put_partition(self._name, df, _SEGMENT, base_id, **options)
            return
        year = F.zeroifnull(F.year("start_date")).cast("bigint")
        segmented_df = df.withColumn(
            _SEGMENT, base_id + year * _PARTS + F.spark_partition_id() % _PARTS
        )
        sorted_df = segmented_df.sortWithinPartitions(_SEGMENT, "trip_key")
        self.warehouse.put_partitions(self._name, sorted_df, _SEGMENT, **options)


def _mark_inserted(df: DataFrame, source_batch: str) -> DataFrame:
    return df.withColumns(
        {"source_batch": F.lit(source_batch), "change_kind": F.lit("inserted")}
    )


def _collect_segment_ids(df: DataFrame) -> set[int]:
    return {segment for (segment,) in df.select(_SEGMENT).dropna().distinct().collect()}


def _segment_write_id(segment: int) -> int:
    return segment // (_YEARS * _PARTS)
