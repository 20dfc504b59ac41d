"""Test how the silver, declared and maintenance jobs handle missing input, failures and reruns."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import create_raw_df, collect_sorted_rows, stopping_at
from tripledger.operators import constraints
from tripledger.plans import declared, gold, maintenance, silver
from tripledger.plans.incremental import GOLD_HISTORY, apply_batch
from tripledger.schema import CHILD_FEEDS, FEEDS, LEGS, PAYMENTS, TICKETS, TRIPS
from tripledger.sources.dataset import read_raw_layer
from tripledger.streaming.silver import follow_payments, follow_trips


def trips(spark, *rows):
    """Create raw trips for one agency from (row_id, trip_id, per_diem_amount) tuples."""
    columns = "row_id trip_id per_diem_amount agency_name"
    return create_raw_df(spark, TRIPS, columns, *((*row, "A") for row in rows))


def test_missing_columns(spark):
    with pytest.raises(ValueError, match="job_title"):
        silver.clean_trips(trips(spark).drop("job_title"))
    payments = create_raw_df(spark, PAYMENTS, "trip_id amount", ["1", "2"]).drop(
        "payment_type"
    )
    assert collect_sorted_rows(silver.clean_payments(payments)) == [(1, 2)]
    legs = create_raw_df(spark, LEGS, "trip_id origin", ["1", "X"]).select(
        "trip_id", "origin"
    )
    assert collect_sorted_rows(silver.clean_legs(legs)) == [(1, "X")]
    tickets = create_raw_df(spark, TICKETS, "trip_id", ["1"]).drop("fare")
    assert collect_sorted_rows(silver.clean_tickets(tickets)) == [(1, 0)]


def test_constrained_tables_satisfy_constraints_without_data_loss(
    spark, warehouse, odd_data
):
    raw_layer = read_raw_layer(spark, odd_data)
    declared.load_with_constraints(warehouse, raw_layer)
    tables = {feed: warehouse.read(f"constrained_{feed.name}") for feed in FEEDS}

    assert constraints.check_primary_key(
        tables[TRIPS], ["trip_id"], "trip_id"
    ).isEmpty()
    assert constraints.check_unique(
        tables[LEGS], ["trip_key", "leg_sequence"], "row_id"
    ).isEmpty()
    for feed in CHILD_FEEDS:
        table = tables[feed]
        assert constraints.check_foreign_key(
            table, tables[TRIPS], ["trip_key"], "row_id"
        ).isEmpty()
        ids = [
            key
            for _, key in collect_sorted_rows(
                table, "row_id", declared.SURROGATE_KEYS[feed]
            )
        ]
        assert ids and ids == list(range(1, len(ids) + 1))
    for feed, table in tables.items():
        violation_conditions = [
            *(
                F.length(c) > max_length
                for c, max_length in declared.MAX_LENGTHS.items()
                if c in table.columns
            ),
            *(F.isnull(c) for c in declared.REQUIRED_COLUMNS if c in table.columns),
            *(
                F.col(c) < 0
                for c in declared.NON_NEGATIVE_COLUMNS
                if c in table.columns
            ),
        ]
        assert table.filter(F.greatest(*violation_conditions)).isEmpty()
        quarantine = warehouse.read(f"constrained_{feed.name}_quarantine")
        assert quarantine.drop("outcome").exceptAll(raw_layer[feed]).isEmpty()
        assert table.count() + quarantine.count() == raw_layer[feed].count()


def test_merge_inserts_each_trip_once_without_rewriting_files(spark, warehouse):
    maintenance.merge_new_trips(warehouse, trips(spark, (5, "a", "1")), "base")
    base_files = set(warehouse.read(TRIPS.silver_table).inputFiles())
    increment = trips(spark, (1, "a", "2"), (7, "b", "3"), (6, "b", "4"))
    with stopping_at(TRIPS.silver_table):
        maintenance.merge_new_trips(warehouse, increment, "lost")
    for label in ("new", "again"):
        maintenance.merge_new_trips(warehouse, increment, label)
    stored = warehouse.stored(TRIPS.silver_table)
    assert collect_sorted_rows(stored, "total_amount", "source_batch") == [
        (1, "base"),
        (4, "new"),
    ]
    assert base_files < set(stored.inputFiles())


def test_upsert_keeps_latest_row_and_is_idempotent(spark, warehouse):
    maintenance.upsert_latest_trips(
        warehouse, trips(spark, (5, "a", "1"), (6, "b", "2")), "base"
    )
    corrections = trips(
        spark, (1, "a", "3"), (7, "b", None), (8, "c", "4"), (9, "c", "5")
    )
    with stopping_at(TRIPS.silver_table):
        maintenance.upsert_latest_trips(warehouse, corrections)
    for label in ("fix", "again"):
        maintenance.upsert_latest_trips(warehouse, corrections, label)
        stored = warehouse.stored(TRIPS.silver_table)
        assert collect_sorted_rows(
            stored, "trip_id", "total_amount", "source_batch", "change_kind"
        ) == [
            ("a", 1, "base", "inserted"),
            ("b", 0, "fix", "updated"),
            ("c", 5, "fix", "inserted"),
        ]


def create_dated_trips(spark, *rows):
    columns = "row_id trip_id start_date agency_name other_amount"
    return create_raw_df(
        spark, TRIPS, columns, *((*row, "A", "1.234,56") for row in rows)
    )


def get_trip_file_paths(warehouse, condition):
    df = warehouse.stored(TRIPS.silver_table).filter(condition)
    return collect_sorted_rows(df, "trip_id", "_metadata.file_path")


def test_backfill_and_upsert_do_not_rewrite_other_year_partitions(spark, warehouse):
    raw_trips = create_dated_trips(
        spark,
        (1, "a", "1/1/2024"),
        (2, "a", "1/1/2025"),
        (3, "b", "1/1/2025"),
        (4, "c", None),
    )
    maintenance.merge_new_trips(warehouse, raw_trips)
    other_year_files = get_trip_file_paths(warehouse, "trip_id != 'b'")

    maintenance.upsert_latest_trips(
        warehouse, create_dated_trips(spark, (9, "b", "1/1/2026"))
    )
    maintenance.backfill_year(warehouse, raw_trips, 2025)
    stored = warehouse.read(TRIPS.silver_table).select(
        F.year("start_date"), "trip_id", "total_amount"
    )
    assert collect_sorted_rows(stored) == [
        (2024, "a", 0),
        (2025, "b", Decimal("1234.56")),
        (None, "c", 0),
    ]
    assert get_trip_file_paths(warehouse, "trip_id != 'b'") == other_year_files


def test_incremental_gold_applies_retried_or_replayed_batch_exactly_once(
    spark, warehouse
):
    legs = create_raw_df(spark, LEGS, "trip_id destination", ["1", "X"], ["2", "X"])
    payments = create_raw_df(spark, PAYMENTS, "trip_id amount", ["1", "3"])
    first_batch = (trips(spark, (5, "1", "10")), legs, payments)
    second_batch = (
        trips(spark, (1, "1", "999"), (6, "2", "30")),
        legs.limit(1),
        payments,
    )

    apply_batch(warehouse, 1, *first_batch)
    with stopping_at(GOLD_HISTORY):
        apply_batch(warehouse, 2, *second_batch)
    for batch_no, batch in ((1, first_batch), (2, second_batch), (2, second_batch)):
        apply_batch(warehouse, batch_no, *batch)

    assert collect_sorted_rows(warehouse.read(gold.TOP_AGENCIES.table)) == [("A", 40)]
    assert collect_sorted_rows(warehouse.read(gold.TOP_DESTINATIONS.table)) == [
        ("X", Decimal("16.67"))
    ]
    assert collect_sorted_rows(warehouse.read(gold.TOP_TRANSPORT_MODE.table)) == [
        (None, 3)
    ]
    with pytest.raises(ValueError, match="cannot follow"):
        apply_batch(warehouse, 0, *first_batch)
