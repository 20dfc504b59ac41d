"""Streaming aggregations that maintain rankings and counts regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.functions.parsing import day_first_date
from tripledger.operators.columns import union_labelled
from tripledger.operators.ordered import with_rank
from tripledger.operators.tallies import merge_aggregates, tally_mean
from tripledger.plans import incremental
from tripledger.plans.incremental import BatchState
from tripledger.plans.silver import clean_legs
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.runner import start_job

AGENCY_COSTS = "live_agency_costs"
DESTINATION_COSTS = "live_destination_costs"
LEG_COUNTS = "live_leg_counts"


def _update_running_totals(state: BatchState, deltas: DataFrame) -> DataFrame:
    """Merge a batch's ``deltas`` into the job's running totals and return the updated totals."""
    return state.carry(
        "tally", merge_aggregates([state.previous("tally", like=deltas), deltas])
    )


def _prune_long_text_columns(raw_trips: DataFrame) -> DataFrame:
    """Null out unused text columns to avoid reading them.

    Spark cannot apply column pruning to a micro-batch.
    """
    return raw_trips.withColumns(
        dict.fromkeys(("destinations", "reason"), F.lit(None).cast("string"))
    )


def follow_agency_costs(
    warehouse: Warehouse, raw_trips: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a ranking of all agencies by total trip cost in ``AGENCY_COSTS``.

    If an earlier record arrives for an existing trip, the later record's cost is retracted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = BatchState(warehouse, AGENCY_COSTS, batch_id)
        trip_changes = incremental.record_trip_changes(state, batch_df, any_order=True)
        costs = _update_running_totals(
            state, incremental.compute_agency_deltas(trip_changes)
        )
        costs = costs.toDF("agency_name", "trip_count", "total_cost")
        warehouse.replace(
            AGENCY_COSTS, with_rank(costs, "rank_no", "total_cost", ["agency_name"])
        )

    return start_job(
        warehouse,
        AGENCY_COSTS,
        _prune_long_text_columns(raw_trips),
        process_batch,
        interval,
    )


def follow_destination_costs(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    raw_legs: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the average trip cost per leg for each destination in ``DESTINATION_COSTS``.

    A leg may arrive any time before or after its trip. A stream-stream join would need unbounded
    state and could not retract a trip, so this job stores counts in state tables instead.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = BatchState(warehouse, DESTINATION_COSTS, batch_id)
        trip_changes = incremental.record_trip_changes(
            state, batch_df.filter("feed = 'trips'"), any_order=True
        )
        visits = incremental.record_visits(state, batch_df.filter("feed = 'legs'"))
        costs = _update_running_totals(
            state, incremental.compute_destination_deltas(state, trip_changes, visits)
        )
        avg_costs = costs.select("*", tally_mean())
        warehouse.replace(
            DESTINATION_COSTS,
            avg_costs.toDF("destination", "pair_count", "cost_sum", "avg_cost"),
        )

    legs = clean_legs(raw_legs).select("trip_key", "destination")
    combined_stream = union_labelled(
        "feed", {"trips": _prune_long_text_columns(raw_trips), "legs": legs}
    )
    return start_job(
        warehouse, DESTINATION_COSTS, combined_stream, process_batch, interval
    )


def follow_leg_counts(
    warehouse: Warehouse, raw_legs: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain leg counts by travel month, transport mode and destination state in ``LEG_COUNTS``.

    Aggregation state is one counter per group. There is no watermark, so late-arriving legs still
    update their month's count.
    """
    month = F.trunc(day_first_date(F.col("origin_date")), "month").alias("travel_month")
    counts = (
        clean_legs(raw_legs, keep=["origin_date"])
        .groupBy(month, "transport_mode", "destination_state")
        .agg(F.count("*").alias("leg_count"))
    )

    def write_counts(counts_df: DataFrame, _: int) -> None:
        warehouse.replace(LEG_COUNTS, counts_df)

    return start_job(
        warehouse, LEG_COUNTS, counts, write_counts, interval, output_mode="complete"
    )
