"""Test reports and audits on four synthetic trips against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import raw_table, collect_sorted_rows
from tripledger.plans import audit
from tripledger.queries import catalog
from tripledger.queries.support import read_silver
from tripledger.runtime import run_concurrently
from tripledger.schema import LEGS, PAYMENTS, TICKETS, TRIPS
from tripledger.sources.dataset import table_path

JAN = date(2025, 1, 1)
JAN_30 = date(2025, 1, 30)
JAN_31 = date(2025, 1, 31)
FEB = date(2025, 2, 1)
EARLY = datetime(2025, 2, 9)
LATE = datetime(2025, 3, 9)
DONE = "Realizada"
CANCELLED = "Não realizada"
WITHHELD = "NOME RESERVADO"

TABLES = {
    TRIPS: (
        "trip_id agency_code agency_name traveler_name status urgent start_date end_date "
        "destinations per_diem_amount ticket_amount refund_amount loaded_at",
        (
            *f"1;10;A;Ana;{DONE};SIM;30/1/2025;1/2/2025;Sé/X,Lua/Y;100;50;0".split(";"),
            EARLY,
        ),
        (*f"2;10;A;Ana;{DONE};NÃO;31/1/2025;31/1/2025;Sé/X;20;0;10".split(";"), LATE),
        (
            *f"3;10;A;Bia;{CANCELLED};;1/2/2025;1/2/2025;none;1.000,00;40;0".split(";"),
            LATE,
        ),
        (*f"4;10;B;{WITHHELD};{DONE};NÃO;;;Mar/Z;500;0;0".split(";"), LATE),
    ),
    LEGS: (
        "trip_id leg_sequence origin_date origin destination destination_state",
        ("1", "1", "29/1/2025", "Lar", "Sé", "X"),
        ("1", "2", "1/2/2025", "Sé", "Lar", "X"),
        ("2", "1", "31/1/2025", "Lar", "Sé", "X"),
        ("2", "2", "31/1/2025", "Rio", "Sés", "X"),
    ),
    PAYMENTS: (
        "trip_id paying_agency payment_type amount",
        ("1", "A", "DIÁRIAS", "100"),
        ("2", "A", "DIÁRIAS", "20"),
        ("2", "A", "DIÁRIAS", "20"),
        ("3", "B", "PASSAGEM", "40"),
        ("3", "B", "RESTITUIÇÃO", "10"),
        ("9", "B", "OUTROS GASTOS", "49950"),
    ),
    TICKETS: (
        "trip_id origin destination transport_mode fare issue_date",
        ("1", "Lar", "Sé", "Aéreo", "20", "28/1/2025"),
        ("1", "Sé", "Lua", "Aéreo", "30", "31/1/2025"),
        ("3", "Lar", "Sé", "Aéreo", "40", None),
    ),
}

EXPECTED_REPORTS = {
    "agency_cost_restated": [("A", 3, 220, 1200, 2, 1), ("B", 1, 500, 500, 1, 2)],
    "destination_cost_per_trip": [
        ("Lar", 1, 150, 1),
        ("Sé", 2, 90, 2),
        ("Sés", 1, 30, 3),
    ],
    "late_trip_profile": [
        (JAN, 1, 1, 150, 0.5),
        (JAN, 2, 1, 30, 1),
        (FEB, 1, 1, 40, 1),
    ],
    "trip_facts": [
        ("1", "A", JAN_30, 150, 2, 2, 2, 50, 1, 100),
        ("2", "A", JAN_31, 30, 2, 2, 0, 0, 2, 40),
        ("3", "A", FEB, 40, 0, 0, 1, 40, 2, 50),
        ("4", "B", None, 500, 0, 0, 0, 0, 0, 0),
    ],
    "agency_monthly_spend": [
        ("A", JAN, 2, 180, 180, None, 1),
        ("A", FEB, 1, 40, 220, -140, 1),
    ],
    "agency_spend_rollup": [
        ("agency", "A", None, None, 3, 120, 90, 10, 0, 220),
        ("agency", "B", None, None, 1, 500, 0, 0, 0, 500),
        ("all", None, None, None, 4, 620, 90, 10, 0, 720),
        ("status", "A", 2025, CANCELLED, 1, 0, 40, 0, 0, 40),
        ("status", "A", 2025, DONE, 2, 120, 50, 10, 0, 180),
        ("status", "B", None, DONE, 1, 500, 0, 0, 0, 500),
        ("year", "A", 2025, None, 3, 120, 90, 10, 0, 220),
        ("year", "B", None, None, 1, 500, 0, 0, 0, 500),
    ],
    "payer_agency_flows": [
        ("A", "A", 3, 140, 1),
        ("B", "A", 2, 50, 0.001),
        ("B", None, 1, 49950, 0.999),
    ],
    "top_travelers_by_agency": [("A", 1, "Ana", 2, 2, 180), ("A", 2, "Bia", 1, 0, 40)],
    "top_trips_by_destination": [
        ("Lar", 1, "1", "A", 150, 1),
        ("Sé", 1, "1", "A", 150, 1),
        ("Sé", 2, "2", "A", 30, 1),
        ("Sés", 1, "2", "A", 30, 1),
    ],
    "daily_trips_under_way": [
        ("A", JAN_30, 1, 1, 0),
        ("A", JAN_31, 2, 1, 1),
        ("A", FEB, 2, 1, 2),
    ],
    "route_fare_stats": [
        ("lar", "se", "aereo", 2, 20, 20, 40, 40, 20),
        ("se", "lua", "aereo", 1, 30, 30, 30, 30, 0),
    ],
    "ticket_lead_time": [
        ("unknown", "unknown", 1, 40, 40),
        ("urgent", "0-2", 1, 20, 20),
        ("urgent", "after_start", 1, 30, 30),
    ],
    "cheapest_fare_paths": [
        ("lar", 0, 0, None),
        ("lua", 50, 2, None),
        ("se", 20, 1, 20),
    ],
    "reconcile_trip_amounts": [
        (2, "per_diem", 20, 40, 20),
        (4, "per_diem", 500, None, -500),
    ],
    "cancelled_trip_spend": [("A", 1, 1, 40, 10, 30)],
    "trip_itineraries": [(1, 2, "Lar", "Lar", 0, True), (2, 2, "Lar", "Sés", 1, False)],
    "legs_outside_trip_dates": [("1", JAN_30, FEB, 2, 1, 0, 1)],
    "overlapping_trips": [("2", "A", "Ana", JAN_31, FEB, 0)],
    "duplicate_payments": [(1, 2, "DIÁRIAS", 20, 2, 2, 20)],
    "tickets_without_leg": [
        (2, 1, "Sé", "Lua", 30, "other_route"),
        (3, 3, "Lar", "Sé", 40, "no_legs"),
    ],
    "monetary_unit_sample": [(6, 9, 49950, 50140, 1)],
    "city_spelling_variants": [("x", "ses", 1, "se", 2)],
    "agency_code_conflicts": [("10", "a", "b", 1, 500)],
    "destination_list_mismatch": [
        ("1", 2, "lua", None),
        ("2", 2, None, "ses"),
        ("4", 0, "mar", None),
    ],
    "traveler_identities": [(1, 1, 1), (2, 1, 1), (3, 3, 1)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("by-hand"))
    for feed, table in TABLES.items():
        pq.write_table(raw_table(feed, *table), table_path(directory, feed.raw_table))
    return directory


@pytest.fixture(scope="module")
def results(spark, data_dir):
    reports = run_concurrently(
        spark,
        lambda name: collect_sorted_rows(catalog()[name](spark, data_dir)),
        EXPECTED_REPORTS,
    )
    return dict(zip(EXPECTED_REPORTS, reports))


def test_trips_above_median_are_flagged_as_outliers(spark, data_dir):
    flagged = audit.find_outlier_trips(read_silver(spark, data_dir, TRIPS), percent=50)
    assert collect_sorted_rows(flagged) == [("1", "A", 2, 150, 0, 40, "both")]
