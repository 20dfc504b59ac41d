"""Tests for streaming jobs with late-arriving data, mid-batch failures and restarts."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from tests.builders import create_raw_df, collect_sorted_rows, stopping_at
from tripledger.schema import LEGS, PAYMENTS, TRIPS
from tripledger.streaming import alerts, silver, totals
from tripledger.streaming.runner import read_raw_stream, replay_as_stream

COLUMNS = {
    TRIPS: "row_id trip_id agency_name other_amount",
    LEGS: "trip_id destination origin_date",
    PAYMENTS: "row_id trip_id amount",
}


@pytest.fixture
def deliver(spark, tmp_path):
    def append_rows(feed, *rows, extra_columns=""):
        batch_df = create_raw_df(spark, feed, f"{COLUMNS[feed]} {extra_columns}", *rows)
        batch_df.write.parquet(str(tmp_path / feed.name), "append")

    return append_rows


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Run a streaming job on the given feeds until all available rows are processed."""

    def run_to_completion(job, *feeds):
        streams = [
            read_raw_stream(spark, str(tmp_path / feed.name), feed) for feed in feeds
        ]
        job(warehouse, *streams).awaitTermination()

    return run_to_completion


def test_late_arriving_earlier_delivery_replaces_stored_trip(warehouse, deliver, run):
    deliver(TRIPS, (5, "a", "A", "5"), (6, "b", "A", "6"))
    run(silver.follow_trips, TRIPS)
    deliver(
        TRIPS,
        (2, "a", "A", "2"),
        (1, "b", None, "1"),
        (7, "b", "A", "7"),
        (8, "c", "A", "8"),
    )
    with stopping_at(TRIPS.silver_table):
        run(silver.follow_trips, TRIPS)
    run(silver.follow_trips, TRIPS)
    stored_rows = collect_sorted_rows(
        warehouse.read(TRIPS.silver_table), "trip_id", "total_amount"
    )
    assert stored_rows == [("a", 2), ("b", 6), ("c", 8)]


def test_merge_trips_is_idempotent(spark, warehouse):
    batches = [[(5, "a", "A", "5")], [(2, "a", "A", "2"), (8, "c", "A", "8")]]
    for batch_id in (0, 0, 1, 1):
        batch_df = create_raw_df(spark, TRIPS, COLUMNS[TRIPS], *batches[batch_id])
        silver.merge_trips(warehouse, batch_df)
    assert collect_sorted_rows(warehouse.stored(TRIPS.silver_table), "row_id") == [
        (2,),
        (8,),
    ]


def test_failure_between_payment_writes_creates_no_duplicates(warehouse, deliver, run):
    deliver(PAYMENTS, (1, "7", "1,50"), (2, "x", "2"))
    with stopping_at(silver.PAYMENT_QUARANTINE):
        run(silver.follow_payments, PAYMENTS)
    deliver(PAYMENTS, (3, "7", None))
    run(silver.follow_payments, PAYMENTS)
    outcomes = collect_sorted_rows(
        silver.payment_outcomes(warehouse), "row_id", "outcome"
    )
    assert outcomes == [(1, "kept"), (2, "bad_id"), (3, "missing_amount")]
    assert collect_sorted_rows(
        warehouse.read(silver.PAYMENT_QUARANTINE), "trip_id"
    ) == [("7",), ("x",)]


def test_superseded_trip_is_retracted_from_agency_costs(warehouse, deliver, run):
    deliver(TRIPS, (9, "a", "Gone", "90"), (10, "b", "Stays", "5"))
    run(totals.follow_agency_costs, TRIPS)
    deliver(TRIPS, (5, "a", "Stays", "50"))
    with stopping_at(totals.AGENCY_COSTS):
        run(totals.follow_agency_costs, TRIPS)
    deliver(TRIPS, (1, "a", "First", "10"), (7, "a", "Gone", "70"))
    run(totals.follow_agency_costs, TRIPS)
    assert collect_sorted_rows(warehouse.read(totals.AGENCY_COSTS)) == [
        ("First", 1, 10, 1),
        ("Stays", 1, 5, 2),
    ]


def test_legs_join_trips_regardless_of_arrival_order(warehouse, deliver, run):
    deliver(TRIPS, (9, "1", "A", "90"))
    deliver(LEGS, ("1", "X", None), ("2", "X", None), ("3", "Never", None))
    run(totals.follow_destination_costs, TRIPS, LEGS)
    assert collect_sorted_rows(warehouse.read(totals.DESTINATION_COSTS)) == [
        ("X", 1, 90, 90)
    ]

    deliver(TRIPS, (1, "1", "A", "10"), (2, "02", "A", "40"))
    deliver(LEGS, ("1", "X", None), ("2", None, None))
    with stopping_at(totals.DESTINATION_COSTS):
        run(totals.follow_destination_costs, TRIPS, LEGS)
    run(totals.follow_destination_costs, TRIPS, LEGS)
    costs = collect_sorted_rows(warehouse.read(totals.DESTINATION_COSTS))
    assert costs == [("X", 3, 60, 20), (None, 1, 40, 40)]


def test_late_arriving_leg_updates_monthly_count(warehouse, deliver, run):
    deliver(LEGS, ("1", "X", "31/01/2020"), ("1", "X", "01/12/2025"))
    run(totals.follow_leg_counts, LEGS)
    deliver(LEGS, ("2", "X", "02/01/2020"), ("2", "X", "soon"))
    with stopping_at(totals.LEG_COUNTS):
        run(totals.follow_leg_counts, LEGS)
    run(totals.follow_leg_counts, LEGS)
    counts = collect_sorted_rows(
        warehouse.read(totals.LEG_COUNTS), "travel_month", "leg_count"
    )
    assert counts == [(date(2020, 1, 1), 2), (date(2025, 12, 1), 1), (None, 1)]


def day(offset_days: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset_days)


def get_alerted_row_ids(warehouse) -> list[int]:
    return [
        row_id
        for (row_id,) in collect_sorted_rows(
            warehouse.read(alerts.ALERTS_TABLE), "row_id"
        )
    ]


def test_alerts_are_emitted_once_as_trip_watermark_advances(warehouse, deliver, run):
    job = partial(alerts.follow_unmatched_payments, disorder=timedelta(0))
    deliver = partial(deliver, extra_columns="loaded_at")
    deliver(
        PAYMENTS,
        *((n, str(n), "1", day(0)) for n in (1, 2, 3, 4)),
        (5, "5", "1", day(30)),
    )
    deliver(TRIPS, (1, "1", "A", None, day(-900)), (4, "4", None, None, day(1)))
    run(job, PAYMENTS, TRIPS)
    assert get_alerted_row_ids(warehouse) == []

    deliver(TRIPS, (2, "2", "A", None, day(35)), (3, "3", "A", None, day(35.001)))
    with stopping_at(alerts.PENDING_TABLE):
        run(job, PAYMENTS, TRIPS)
    run(job, PAYMENTS, TRIPS)
    assert get_alerted_row_ids(warehouse) == [3, 4]

    for _ in range(2):
        alerts.flush_unmatched_payments(warehouse)
    deliver(TRIPS, (5, "5", "A", None, day(99)))
    run(job, PAYMENTS, TRIPS)
    assert get_alerted_row_ids(warehouse) == [3, 4, 5]


def test_alerts_are_deferred_until_flush_without_lateness_bound(
    warehouse, deliver, run
):
    deliver = partial(deliver, extra_columns="loaded_at")
    deliver(PAYMENTS, (1, "1", "1", day(0)), (2, "2", "1", day(0)))
    for loaded_at in (day(500), day(3)):
        deliver(TRIPS, (1, "1", "A", None, loaded_at))
        run(alerts.follow_unmatched_payments, PAYMENTS, TRIPS)
    alerts.flush_unmatched_payments(warehouse)
    assert get_alerted_row_ids(warehouse) == [2]


def test_replay_emits_each_row_exactly_once_across_batches(spark, warehouse):
    payments_df = create_raw_df(
        spark, PAYMENTS, "trip_id amount", *[("1", "1")] * 50
    ).coalesce(1)
    silver.follow_payments(
        warehouse, replay_as_stream(payments_df, PAYMENTS, parts=3)
    ).awaitTermination()
    assert warehouse.partitions(silver.PAYMENT_QUARANTINE) == {0, 1, 2}
    assert collect_sorted_rows(
        warehouse.stored(PAYMENTS.silver_table), "row_id"
    ) == collect_sorted_rows(payments_df, "row_id")
