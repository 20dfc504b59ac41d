"""Test incomplete load detection, raw layer compaction and load rollback."""

from __future__ import annotations

from tests.builders import create_raw_df, collect_sorted_rows
from tests.compare import fetch_rows
from tripledger.plans import gold, raw_care
from tripledger.plans.layers import import_raw
from tripledger.plans.silver import refresh_silver
from tripledger.queries import loading
from tripledger.schema import FEEDS, LEGS, PAYMENTS, TICKETS, TRIPS


def test_detects_incomplete_loads_using_median_ratio(spark):
    load_sizes_by_feed = {
        TRIPS: [4, 4, 4, 4, 4, 0],
        LEGS: [8, 8, 8, 6, 1, 1],
        PAYMENTS: [8, 8, 8, 5, 1, 0],
        TICKETS: [4, 4, 4, 0, 1, 0],
    }
    raw_layer = {
        feed: create_raw_df(
            spark,
            feed,
            "load_id",
            *([load_id] for load_id, size in enumerate(sizes) for _ in range(size)),
        )
        for feed, sizes in load_sizes_by_feed.items()
    }
    findings = collect_sorted_rows(
        raw_care.find_incomplete_loads(raw_layer).filter("load_id > 2")
    )
    assert findings[:3] == [
        (3, "legs", 6, 4, 2, 8, "ok"),
        (3, "payments", 5, 4, 2, 8, "short"),
        (3, "tickets", 0, 4, 1, 4, "missing"),
    ]
    assert [row[-1] for row in findings[3:]] == ["all_low"] * 3 + ["no_trips"] * 3


def test_rolled_back_trip_falls_back_to_next_loaded_version(spark, warehouse):
    columns = "load_id trip_id agency_name other_amount"
    trips = create_raw_df(
        spark,
        TRIPS,
        columns,
        (1, "a", "A", "1"),
        (1, "b", "A", "20"),
        (2, "a", "B", "300"),
    )
    child_tables = {
        feed: create_raw_df(spark, feed, "load_id trip_id", (1, "1"), (2, "1"))
        for feed in FEEDS
    }
    import_raw(warehouse, {**child_tables, TRIPS: trips})
    refresh_silver(warehouse)

    report = collect_sorted_rows(raw_care.roll_back_loads(warehouse, [1, 99]))
    assert [report[0], report[-1]] == [
        ("legs", 1, 2, 1, 0, None, None),
        ("trips", 2, 2, 1, 1, 21, 300),
    ]
    assert collect_sorted_rows(warehouse.read(gold.TOP_AGENCIES.table)) == [("B", 300)]


def test_compaction_preserves_all_rows_in_one_file_per_feed(spark, odd_data):
    sql = """SELECT feed, count(*), count(DISTINCT file_id), count(*) FILTER (malformed), 1
        FROM delivered_rows GROUP BY feed ORDER BY feed"""
    report = loading.compact_raw_layer(spark, odd_data).drop(
        "files_before", "bytes_after"
    )
    assert collect_sorted_rows(report) == fetch_rows(odd_data, sql)
