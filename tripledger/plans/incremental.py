"""Update the gold tables incrementally, without cleaning earlier batches again.

Job state is stored in tables partitioned by batch. Batch n reads only the state of earlier batches
and adds only its own partitions, so an interrupted batch that is retried is counted exactly once.
Earlier partitions are compacted as they accumulate, and reads are pruned to the batch's key ranges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.operators.columns import union_all, union_labelled
from tripledger.operators.joins import filter_by_batch_keys
from tripledger.operators.ranking import dedup_first
from tripledger.operators.tallies import (
    merge_aggregates,
    count_children,
    tally,
    aggregate_parent_child_join,
)
from tripledger.plans import gold
from tripledger.plans.silver import clean_legs, clean_payments, clean_trips, trip_key
from tripledger.runtime import run_concurrently
from tripledger.sources.growing import build_key_range_filter, parts_to_merge
from tripledger.sources.warehouse import Warehouse

BATCH_COLUMN = "batch_no"
GOLD_HISTORY = "gold_history"

_TRIP_STATE_COLUMNS = (
    "trip_id",
    "row_id",
    "trip_key",
    "agency_name",
    "traveler_name",
    "duration_days",
    "total_amount",
)


@dataclass(frozen=True)
class BatchState:
    """A batch-scoped view of the state tables of ``job``, named ``<job>_<name>``."""

    warehouse: Warehouse
    job: str
    batch_no: int

    def log(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Append ``df`` to a log table, sorted by ``key``, and return the rows as stored."""
        table = self._table(name)
        sizes = self.warehouse.partition_bytes(table)
        if batches_to_compact := parts_to_merge(
            {n: size for n, size in sizes.items() if n < self.batch_no}
        ):
            compaction_df = self._read(
                name, F.col(BATCH_COLUMN).isin(batches_to_compact)
            )
            repartitioned_df = compaction_df.repartitionByRange(
                key, F.xxhash64(*compaction_df.columns)
            )
            sorted_df = repartitioned_df.sortWithinPartitions(key)
            self.warehouse.put_partition(
                table,
                sorted_df,
                BATCH_COLUMN,
                batches_to_compact[-1],
                drop=batches_to_compact,
            )
        self.warehouse.put_partition(
            table, df.sortWithinPartitions(key), BATCH_COLUMN, self.batch_no
        )
        return self._read(name, F.col(BATCH_COLUMN) == self.batch_no)

    def carry(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot ``df`` for the next batch to read via ``previous``, and return it as stored."""
        stale_batches = sorted(self._earlier_batches(name))[:-1]
        self.warehouse.put_partition(
            self._table(name), df, BATCH_COLUMN, self.batch_no, drop=stale_batches
        )
        return self._read(name, F.col(BATCH_COLUMN) == self.batch_no)

    def earlier(
        self, name: str, like: DataFrame, keys_df: DataFrame, key: str
    ) -> DataFrame:
        """Read rows logged by earlier batches, covering at least every ``key`` in ``keys_df``.

        If there are no earlier batches, return an empty DataFrame with the schema of ``like``.
        """
        if not self._earlier_batches(name):
            return like.limit(0)
        return self._read(name, F.col(BATCH_COLUMN) < self.batch_no).filter(
            build_key_range_filter(keys_df, key)
        )

    def previous(self, name: str, like: DataFrame) -> DataFrame:
        """Return the previous snapshot, or an empty DataFrame with the schema of ``like``."""
        if not (batches := self._earlier_batches(name)):
            return like.limit(0)
        return self._read(name, F.col(BATCH_COLUMN) == max(batches))

    def _table(self, name: str) -> str:
        return f"{self.job}_{name}"

    def _earlier_batches(self, name: str) -> list[int]:
        return [
            n for n in self.warehouse.partitions(self._table(name)) if n < self.batch_no
        ]

    def _read(self, name: str, batch_filter: Column) -> DataFrame:
        return (
            self.warehouse.read(self._table(name))
            .filter(batch_filter)
            .drop(BATCH_COLUMN)
        )


def record_trip_changes(
    state: BatchState, raw_trips: DataFrame, any_order: bool
) -> DataFrame:
    """Log and return a batch's changes to the set of silver trips.

    A ``sign`` of 1 marks an insert and -1 a retraction. Rows for existing trips are normally
    ignored. With ``any_order``, a row with a lower ``row_id`` replaces the existing version.
    """
    incoming_trips = clean_trips(raw_trips, keep=["row_id"]).select(
        *_TRIP_STATE_COLUMNS, F.lit(1).alias("sign")
    )
    candidate_trips = state.earlier(
        "trips",
        incoming_trips,
        raw_trips.withColumn("trip_key", trip_key()),
        "trip_key",
    )
    logged_trips = filter_by_batch_keys(candidate_trips, raw_trips, "trip_id")
    if not any_order:
        return state.log(
            "trips",
            incoming_trips.join(logged_trips, "trip_id", "left_anti"),
            "trip_key",
        )

    def to_struct(trips: DataFrame, name: str) -> DataFrame:
        return trips.select("trip_id", F.struct(*incoming_trips.columns).alias(name))

    # A trip's versions are logged with decreasing row ids, so the lowest is the current version.
    joined_df = to_struct(incoming_trips, "new").join(
        to_struct(logged_trips.filter("sign = 1"), "old"), "trip_id", "left"
    )
    upserts = dedup_first(joined_df, ["trip_id"], ["old.row_id"]).filter(
        "old IS NULL OR new.row_id < old.row_id"
    )
    changes = upserts.select(
        F.inline(F.array("new", F.col("old").withField("sign", F.lit(-1))))
    )
    return state.log("trips", changes.filter(F.isnotnull("sign")), "trip_key")


def record_visits(state: BatchState, legs: DataFrame) -> DataFrame:
    """Log and return a batch's silver leg counts per trip key and destination."""
    return state.log("visits", count_children(legs, "trip_key", "destination"), "key")


def compute_agency_deltas(trip_changes: DataFrame) -> DataFrame:
    """Compute a batch's deltas to the trip cost aggregates by agency."""
    return tally(trip_changes, "agency_name", "total_amount", weight="sign")


def compute_destination_deltas(
    state: BatchState, trip_changes: DataFrame, visits: DataFrame
) -> DataFrame:
    """Compute a batch's trip cost deltas by destination, whether trips or legs arrive first.

    Changed trips are joined to all visits so far, and new visits are joined to earlier trips.
    """

    def aggregate_costs(trips: DataFrame) -> DataFrame:
        return tally(trips, "trip_key", "total_amount", weight="sign")

    changed_keys = trip_changes.select(F.col("trip_key").alias("key"))
    all_visits = state.earlier("visits", visits, changed_keys, "key").unionByName(
        visits
    )
    visit_keys = visits.select(F.col("key").alias("trip_key"))
    candidate_trips = state.earlier("trips", trip_changes, visit_keys, "trip_key")
    earlier_trips = filter_by_batch_keys(candidate_trips, visit_keys, "trip_key")
    return union_all(
        [
            aggregate_parent_child_join(aggregate_costs(trip_changes), all_visits),
            aggregate_parent_child_join(aggregate_costs(earlier_trips), visits),
        ]
    )


def apply_batch(
    warehouse: Warehouse,
    batch_no: int,
    raw_trips: DataFrame,
    raw_legs: DataFrame,
    raw_payments: DataFrame,
) -> None:
    """Incrementally update the seven gold tables with a batch of raw rows.

    Batch numbers must increase. The results are also appended to ``GOLD_HISTORY``, which marks the
    batch as applied, so a restarted job can safely replay all its batches.
    """
    applied_batches = warehouse.partitions(GOLD_HISTORY)
    if batch_no in applied_batches:
        return
    if batch_no < max(applied_batches, default=batch_no):
        raise ValueError(f"batch {batch_no} cannot follow batch {max(applied_batches)}")

    state = BatchState(warehouse, "gold_state", batch_no)
    legs = clean_legs(raw_legs)
    trip_changes, visits = run_concurrently(
        warehouse.spark,
        lambda task: task(),
        [
            lambda: record_trip_changes(state, raw_trips, False),
            lambda: record_visits(state, legs),
        ],
    )
    deltas_by_dimension = {
        "agency_name": compute_agency_deltas(trip_changes),
        "destination": compute_destination_deltas(state, trip_changes, visits),
        "payment_type": tally(clean_payments(raw_payments), "payment_type", "amount"),
        "transport_mode": tally(legs, "transport_mode"),
        "destination_state": tally(legs, "destination_state"),
    }
    deltas = union_labelled("tally", deltas_by_dimension)
    aggregates = merge_aggregates(
        [state.previous("tallies", like=deltas), deltas], keys=["tally"]
    )
    aggregates = state.carry("tallies", aggregates)

    longest_df = gold.longest_trip(trip_changes)
    longest_df = gold.longest_trip(
        state.previous("longest", like=longest_df).unionByName(longest_df)
    )
    results = {gold.LONGEST_TRIP: state.carry("longest", longest_df)}
    for ranking in gold.RANKINGS:
        results[ranking] = ranking.of(
            aggregates.filter(F.col("tally") == ranking.subject)
        )
    gold.write_gold_tables(warehouse, results)
    warehouse.put_partition(
        GOLD_HISTORY, gold.gold_report(warehouse), BATCH_COLUMN, batch_no
    )
