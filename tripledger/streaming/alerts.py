"""Alerts for payments with no matching trip loaded before the deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.operators.columns import union_labelled
from tripledger.operators.joins import salted_join, filter_by_batch_keys
from tripledger.plans.incremental import BATCH_COLUMN, BatchState
from tripledger.plans.silver import clean_payments, require_trip_key, filter_valid_trips
from tripledger.runtime import materialize
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.runner import start_job

JOB = "unmatched_payment"
ALERTS_TABLE = f"{JOB}_alerts"
PENDING_TABLE = f"{JOB}_waiting"

_ALERT_COLUMNS = ["row_id", "trip_key", "amount", "loaded_at"]


def follow_unmatched_payments(
    warehouse: Warehouse,
    raw_payments: DataFrame,
    raw_trips: DataFrame,
    patience: timedelta = timedelta(days=35),
    disorder: timedelta | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each payment to ``ALERTS_TABLE`` if its trip is not loaded within ``patience``.

    ``disorder`` is the allowed lateness: how far a trip's ``loaded_at`` may lag behind earlier
    batches. An alert is emitted once the trip watermark (latest ``loaded_at`` minus ``disorder``)
    passes the payment's deadline. If None, no ordering is assumed and alerts are deferred until
    ``flush_unmatched_payments`` is called.

    Earlier trips match regardless of age, which a watermarked join cannot support, so the first
    arrival time of each trip key is stored in a state table.
    """
    deadline = F.col("loaded_at") + F.lit(patience)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Odd batch IDs are reserved for flushes between micro-batches.
        state = BatchState(warehouse, JOB, 2 * batch_id)
        new_trips = batch_df.filter("feed = 'trips'").withColumnRenamed(
            "loaded_at", "arrived_at"
        )
        arrivals = state.log("arrivals", _first_arrivals(new_trips), "trip_key")

        payments = materialize(
            batch_df.filter("feed = 'payments'").select(_ALERT_COLUMNS)
        )
        payments = state.previous("waiting", like=payments).unionByName(payments)
        candidates = state.earlier(
            "arrivals", arrivals, payments, "trip_key"
        ).unionByName(arrivals)
        first_arrivals = _first_arrivals(
            filter_by_batch_keys(candidates, payments, "trip_key")
        )
        unmatched = (
            salted_join(
                payments, first_arrivals, ["trip_key"], "left", spread_by="row_id"
            )
            .filter(F.isnull("arrived_at") | (F.col("arrived_at") > deadline))
            .select(_ALERT_COLUMNS)
        )

        is_overdue = F.lit(False)
        if disorder is not None:
            arrival_times = arrivals.select("arrived_at")
            arrival_times = state.previous("clock", like=arrival_times).union(
                arrival_times
            )
            max_arrival_df = arrival_times.agg(F.max("arrived_at").alias("arrived_at"))
            max_arrived_at = state.carry("clock", max_arrival_df).scalar()
            is_overdue = F.coalesce(
                deadline < max_arrived_at - F.lit(disorder), is_overdue
            )
        flagged = materialize(unmatched.withColumn("overdue", is_overdue))
        state.log("alerts", flagged.filter("overdue").drop("overdue"), "row_id")
        state.carry("waiting", flagged.filter("NOT overdue").drop("overdue"))

    streams = {
        "payments": clean_payments(raw_payments, ["row_id", "loaded_at"]).select(
            _ALERT_COLUMNS
        ),
        "trips": require_trip_key(filter_valid_trips(raw_trips)).select(
            "trip_key", "loaded_at"
        ),
    }
    return start_job(
        warehouse, JOB, union_labelled("feed", streams), process_batch, interval
    )


def _first_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("trip_key").agg(F.min("arrived_at").alias("arrived_at"))


def flush_unmatched_payments(warehouse: Warehouse) -> None:
    """Emit alerts for all pending payments. Call this after both streams have ended."""
    last_id = max(warehouse.partitions(PENDING_TABLE), default=None)
    if last_id is None or last_id % 2:
        return
    state = BatchState(warehouse, JOB, last_id + 1)
    pending = (
        warehouse.read(PENDING_TABLE)
        .filter(F.col(BATCH_COLUMN) == last_id)
        .drop(BATCH_COLUMN)
    )
    state.log("alerts", pending, "row_id")
    state.carry("waiting", pending.limit(0))
