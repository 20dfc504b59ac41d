"""Entry points for audit checks and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.plans import audit, matching
from tripledger.plans.declared import cast_child_rows
from tripledger.queries.support import read_silver
from tripledger.schema import LEGS, PAYMENTS, TICKETS, TRIPS
from tripledger.sources.dataset import read_raw


def reconcile_trip_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose stated per diem or ticket cost does not match their payments or tickets."""
    silver_tables = (
        read_silver(spark, data_dir, feed) for feed in (TRIPS, PAYMENTS, TICKETS)
    )
    return audit.reconcile_trip_amounts(*silver_tables)


def cancelled_trip_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's unrecovered spend on cancelled trips."""
    trips = read_silver(spark, data_dir, TRIPS)
    payments = read_silver(spark, data_dir, PAYMENTS)
    return audit.cancelled_trip_spend(trips, payments)


def trips_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that are unusually long or expensive for their agency."""
    return audit.find_outlier_trips(read_silver(spark, data_dir, TRIPS))


def trip_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each itinerary's endpoints, and whether it has gaps or is not a round trip."""
    return audit.trip_itineraries(
        cast_child_rows(read_raw(spark, data_dir, LEGS), LEGS)
    )


def legs_outside_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with legs that depart before the trip starts or after it ends."""
    legs = cast_child_rows(read_raw(spark, data_dir, LEGS), LEGS)
    return audit.legs_outside_trip_dates(read_silver(spark, data_dir, TRIPS), legs)


def destination_list_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose destination list does not match the destinations of their legs."""
    legs = cast_child_rows(read_raw(spark, data_dir, LEGS), LEGS)
    return audit.destination_list_mismatch(read_silver(spark, data_dir, TRIPS), legs)


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that start during another trip by the same traveler."""
    return audit.overlapping_trips(read_silver(spark, data_dir, TRIPS))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are duplicated within a single load."""
    return audit.duplicate_payments(
        read_silver(spark, data_dir, PAYMENTS, "row_id", "load_id")
    )


def tickets_without_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets whose route matches none of their trip's legs."""
    tickets = read_silver(spark, data_dir, TICKETS, "row_id", "origin", "destination")
    return audit.tickets_without_leg(tickets, read_silver(spark, data_dir, LEGS))


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample payments for audit with probability proportional to amount."""
    return audit.monetary_unit_sample(read_silver(spark, data_dir, PAYMENTS, "row_id"))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled destination cities."""
    return matching.city_spelling_variants(read_silver(spark, data_dir, LEGS))


def traveler_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw trip row to a traveler identity across name spelling variants."""
    return matching.traveler_identities(read_raw(spark, data_dir, TRIPS))
