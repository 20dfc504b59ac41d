"""Streaming jobs that incrementally update the silver tables from raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.operators.columns import union_all
from tripledger.plans.incremental import BatchState
from tripledger.plans.quality import find_rejected_rows
from tripledger.plans.silver import clean_payments, clean_trips
from tripledger.runtime import run_concurrently
from tripledger.schema import PAYMENTS, TRIPS
from tripledger.sources.silver_store import ReplacePolicy, SilverTable
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.runner import start_job

_PAYMENT_JOB = "live_payments"
PAYMENT_QUARANTINE = f"{_PAYMENT_JOB}_rejected"


def follow_trips(
    warehouse: Warehouse, raw_trips: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of raw trips into the silver table, keeping the earliest record per trip.

    Trips are deduplicated against the table without a watermark, so late data is still processed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_trips(warehouse, batch_df)

    return start_job(warehouse, "live_trips", raw_trips, process_batch, interval)


def merge_trips(warehouse: Warehouse, raw_batch: DataFrame) -> None:
    """Upsert a batch of trips, replacing an existing row only if the incoming row is earlier."""
    trips = clean_trips(raw_batch, keep=["row_id"])
    SilverTable(warehouse, TRIPS).merge(trips, "stream", ReplacePolicy.IF_EARLIER)


def follow_payments(
    warehouse: Warehouse, raw_payments: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid payments to the silver table and quarantine invalid ones with their raw values.

    Payments already inserted by a refresh are skipped.
    """
    silver_table = SilverTable(warehouse, PAYMENTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = BatchState(warehouse, _PAYMENT_JOB, batch_id)
        writers = [
            lambda: silver_table.merge(
                clean_payments(batch_df, keep=["row_id"]), "stream"
            ),
            lambda: state.log(
                "rejected", find_rejected_rows(batch_df, PAYMENTS), "row_id"
            ),
        ]
        run_concurrently(warehouse.spark, lambda write: write(), writers)

    return start_job(warehouse, _PAYMENT_JOB, raw_payments, process_batch, interval)


def payment_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return all silver and quarantined payments with their outcome: 'kept' or the drop reason."""
    valid = warehouse.stored(PAYMENTS.silver_table).withColumn("outcome", F.lit("kept"))
    quarantined = warehouse.read(PAYMENT_QUARANTINE).select(
        "row_id", F.col("drop_reason").alias("outcome"), "payment_type"
    )
    return union_all([valid, quarantined]).select(
        "row_id", "outcome", *PAYMENTS.silver_columns
    )
