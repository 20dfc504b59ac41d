"""The transform stage: convert raw string rows into typed silver tables.

Each cleaning job takes raw rows and returns the silver columns, followed by any raw columns named
in ``keep``. Only trips are deduplicated, which is the stage's only shuffle. Legs, payments and
tickets retain their duplicates and are not validated against the trips.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.money import SUM_TYPE
from tripledger.functions.parsing import whole_number
from tripledger.operators import conform
from tripledger.operators.columns import (
    select_existing_columns,
    select_required_columns,
    drop_null_rows,
    resolve_column,
)
from tripledger.operators.ranking import dedup_first
from tripledger.plans.layers import union_feeds
from tripledger.runtime import run_concurrently
from tripledger.schema import (
    FEEDS,
    LEGS,
    PAYMENTS,
    TICKETS,
    TRIP_AMOUNTS,
    TRIP_DATES,
    TRIP_TOTAL_TYPE,
    TRIPS,
    WITHHELD_NAME,
    Feed,
)
from tripledger.sources.silver_store import SilverTable
from tripledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CONTROL_AMOUNTS = {TRIPS: "total_amount", PAYMENTS: "amount", TICKETS: "fare"}


def trip_key() -> Column:
    """Parse ``trip_id`` into the numeric join key for trips and child rows, ignoring padding."""
    return whole_number(F.col("trip_id"))


def require_trip_key(raw: DataFrame) -> DataFrame:
    """Add ``trip_key`` and drop the rows where it cannot be parsed."""
    return conform.parse_required_key(raw, "trip_id", "trip_key")


def filter_valid_trips(raw: DataFrame) -> DataFrame:
    """Keep trip rows that have both an id and an agency."""
    return drop_null_rows(raw, ["trip_id", "agency_name"])


def kept_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rows that qualify for silver, with their values still as strings."""
    if feed is TRIPS:
        return dedup_first(filter_valid_trips(raw), ["trip_id"], ["row_id"])
    return require_trip_key(
        drop_null_rows(raw, ["amount"]) if feed is PAYMENTS else raw
    )


def clean_amounts(
    df: DataFrame, columns: Sequence[str], thousands: str | None = None
) -> DataFrame:
    """Parse strings as amounts, replacing missing, unparseable or negative values with 0."""
    return conform.fill_and_clip_lower(
        conform.parse_money_columns(df, columns, thousands), columns
    )


def cast_trip_rows(
    df: DataFrame,
    keep: Sequence[str] = (),
    thousands: str | None = None,
    subtract_refunds: bool = False,
) -> DataFrame:
    """Convert every row to the silver trip schema, without deduplicating.

    The published figures parse ``1.234,56`` as 0 and add refunds to the total. Pass
    ``thousands="."`` and ``subtract_refunds=True`` for the corrected rules.
    """
    trips = select_required_columns(df, [*TRIPS.headers, *keep]).withColumn(
        "trip_key", trip_key()
    )
    trips = clean_amounts(
        conform.parse_date_columns(trips, TRIP_DATES), TRIP_AMOUNTS, thousands
    )
    trips = conform.derive_duration(trips, "duration_days", *TRIP_DATES)
    deductions = ["refund_amount"] if subtract_refunds else []
    trips = conform.derive_total(
        trips, "total_amount", TRIP_AMOUNTS, TRIP_TOTAL_TYPE, deductions
    )
    return trips.select(*TRIPS.silver_columns, *keep)


def clean_trips(
    raw: DataFrame,
    keep: Sequence[str] = (),
    thousands: str | None = None,
    subtract_refunds: bool = False,
) -> DataFrame:
    """Keep the first valid row per exact ``trip_id`` and convert it with ``cast_trip_rows``."""
    return cast_trip_rows(kept_rows(raw, TRIPS), keep, thousands, subtract_refunds)


def clean_legs(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return legs that have a trip key, with the route columns present in ``raw``."""
    return select_existing_columns(kept_rows(raw, LEGS), [*LEGS.silver_columns, *keep])


def clean_payments(
    raw: DataFrame, keep: Sequence[str] = (), thousands: str | None = None
) -> DataFrame:
    """Return payments that have a trip key and a non-null amount; unparseable amounts become 0."""
    payments = clean_amounts(kept_rows(raw, PAYMENTS), ["amount"], thousands)
    return select_existing_columns(payments, [*PAYMENTS.silver_columns, *keep])


def clean_tickets(
    raw: DataFrame, keep: Sequence[str] = (), thousands: str | None = None
) -> DataFrame:
    """Return tickets that have a trip key; missing or unparseable fares become 0."""
    tickets = clean_amounts(
        resolve_column(kept_rows(raw, TICKETS), "fare"), ["fare"], thousands
    )
    return select_existing_columns(tickets, [*TICKETS.silver_columns, *keep])


CLEANERS = {
    TRIPS: clean_trips,
    LEGS: clean_legs,
    PAYMENTS: clean_payments,
    TICKETS: clean_tickets,
}


def filter_named_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose traveler name is neither null nor withheld."""
    return trips.filter(F.col("traveler_name") != WITHHELD_NAME)


def filter_valid_date_trips(trips: DataFrame) -> DataFrame:
    """Keep silver trips that have both dates and start on or before their end date."""
    return trips.filter(F.col("start_date") <= F.col("end_date"))


def refresh_silver(
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
    *,
    thousands: str | None = None,
    subtract_refunds: bool = False,
) -> list[Feed]:
    """Rebuild the silver table of each feed that has a raw table, and return those feeds.

    Each table is replaced atomically. An error aborts the run but leaves refreshed tables in
    place, so a rerun completes the layer. See ``cast_trip_rows`` for the options;
    ``thousands`` also applies to payments and fares.
    """
    cleaners = {
        TRIPS: partial(
            clean_trips, thousands=thousands, subtract_refunds=subtract_refunds
        ),
        LEGS: clean_legs,
        PAYMENTS: partial(clean_payments, thousands=thousands),
        TICKETS: partial(clean_tickets, thousands=thousands),
    }

    def refresh_feed(feed: Feed) -> None:
        cleaned = cleaners[feed](warehouse.read(feed.raw_table), ["row_id"])
        SilverTable(warehouse, feed).rebuild(cleaned)

    available_feeds = [feed for feed in feeds if warehouse.exists(feed.raw_table)]
    for feed in set(feeds) - set(available_feeds):
        log.warning("skipping %s: there is no %s", feed.silver_table, feed.raw_table)
    run_concurrently(warehouse.spark, refresh_feed, available_feeds)
    return available_feeds


def control_totals(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Compute raw and silver row counts, distinct trip keys and total amount to verify a refresh."""

    def get_silver_totals(feed: Feed) -> DataFrame:
        amount_column = _CONTROL_AMOUNTS.get(feed)
        return warehouse.read(feed.silver_table).agg(
            F.count("*").alias("silver_rows"),
            F.count_distinct("trip_key").alias("trip_keys"),
            (F.zeroifnull(F.sum(amount_column)) if amount_column else F.lit(None))
            .cast(SUM_TYPE)
            .alias("amount_sum"),
        )

    def get_raw_totals(feed: Feed) -> DataFrame:
        return warehouse.read(feed.raw_table).agg(F.count("*").alias("raw_rows"))

    return union_feeds(feeds, get_raw_totals).join(
        union_feeds(feeds, get_silver_totals), "feed"
    )
