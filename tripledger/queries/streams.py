"""Entry points that replay the dataset through a streaming job and return its output."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripledger.plans.extract import file_outcomes
from tripledger.plans.incremental import BATCH_COLUMN
from tripledger.queries.support import YEAR
from tripledger.runtime import run_concurrently
from tripledger.schema import LEGS, PAYMENTS, TRIPS, Feed
from tripledger.sources.dataset import land_deliveries, read_archive, read_raw
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming import alerts, ingest, silver, totals
from tripledger.streaming.runner import replay_as_stream, replay_in_order

_REPLAY_BATCHES = 3


def _run_job_on_replay(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *feeds: Feed,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    streams = run_concurrently(
        spark,
        lambda feed: replay_as_stream(
            read_raw(spark, data_dir, feed), feed, _REPLAY_BATCHES
        ),
        feeds,
    )
    start_query(warehouse, *streams).awaitTermination()
    return warehouse


def stream_export_ingest(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Ingest deliveries from a landing directory in micro-batches and report each file's status."""
    warehouse = Warehouse.scratch(spark)
    files_per_batch = max(
        math.ceil(read_archive(spark, data_dir).count() / _REPLAY_BATCHES), 1
    )
    ingest.ingest_available_exports(
        warehouse, land_deliveries(spark, data_dir), year, files_per_batch
    )
    count_columns = ["rows_loaded", "malformed_rows", "rows_without_id"]
    return file_outcomes(warehouse).select("file_id", "feed", "status", *count_columns)


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed trips into silver in micro-batches and return the table."""
    warehouse = _run_job_on_replay(spark, data_dir, silver.follow_trips, TRIPS)
    return warehouse.read(TRIPS.silver_table)


def stream_silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streamed payments, read back from the silver and quarantine tables."""
    warehouse = _run_job_on_replay(spark, data_dir, silver.follow_payments, PAYMENTS)
    return silver.payment_outcomes(warehouse)


def stream_agency_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agency cost ranking, updated incrementally from the trip stream."""
    warehouse = _run_job_on_replay(spark, data_dir, totals.follow_agency_costs, TRIPS)
    return warehouse.read(totals.AGENCY_COSTS)


def stream_leg_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed legs by travel month, transport mode and destination state."""
    warehouse = _run_job_on_replay(spark, data_dir, totals.follow_leg_counts, LEGS)
    return warehouse.read(totals.LEG_COUNTS)


def stream_destination_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip cost per destination from the trip and leg streams."""
    warehouse = _run_job_on_replay(
        spark, data_dir, totals.follow_destination_costs, TRIPS, LEGS
    )
    return warehouse.read(totals.DESTINATION_COSTS)


def stream_unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each streamed payment whose trip has not arrived within 35 days."""
    warehouse = Warehouse.scratch(spark)
    raw_by_feed = {feed: read_raw(spark, data_dir, feed) for feed in (PAYMENTS, TRIPS)}
    # Rows are replayed in loaded_at order, so alerts can be emitted incrementally.
    for streams in replay_in_order(raw_by_feed, _REPLAY_BATCHES):
        query = alerts.follow_unmatched_payments(
            warehouse, *streams, disorder=timedelta(0)
        )
        query.awaitTermination()
    alerts.flush_unmatched_payments(warehouse)
    return warehouse.read(alerts.ALERTS_TABLE).drop(BATCH_COLUMN)
