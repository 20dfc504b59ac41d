"""Audit checks for inconsistencies in trips, legs, tickets and payments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.money import SUM_TYPE, money_sum, integer_divide
from tripledger.functions.text import fold
from tripledger.operators.columns import (
    drop_null_rows,
    union_all,
    union_labelled,
    with_columns_evaluated_once,
)
from tripledger.operators.joins import find_hot_keys, salted_join
from tripledger.operators.ordered import running_total
from tripledger.operators.quantiles import cumulative_counts, quantile
from tripledger.operators.ranking import dedup_first
from tripledger.plans.silver import filter_valid_date_trips, filter_named_trips
from tripledger.runtime import materialize
from tripledger.schema import TRIP_TOTAL_TYPE

# Sequence numbers are unique 32-bit integers, so a block has at most 2^12 legs and a trip at most
# 2^20 blocks.
_BLOCK_BITS = 12


def reconcile_trip_amounts(
    trips: DataFrame, payments: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return the trip keys whose stated per diem or ticket cost differs from the booked amount.

    A side with no rows is null. One aggregation over all three tables replaces two outer joins.
    """
    claims = trips.select("trip_key", "per_diem_amount", "ticket_amount")
    stated = drop_null_rows(
        claims.toDF("trip_key", "per_diem", "tickets"), ["trip_key"]
    ).unpivot("trip_key", ["per_diem", "tickets"], "comparison", "stated")
    per_diems = payments.filter(fold("payment_type") == "diarias")
    booked = {
        "per_diem": per_diems.select("trip_key", F.col("amount").alias("booked")),
        "tickets": tickets.select("trip_key", F.col("fare").alias("booked")),
    }
    difference = F.zeroifnull("booked_amount") - F.zeroifnull("stated_amount")
    return (
        union_all([stated, union_labelled("comparison", booked)])
        .groupBy("trip_key", "comparison")
        .agg(
            money_sum("stated").alias("stated_amount"),
            money_sum("booked").alias("booked_amount"),
        )
        .withColumn("difference", difference.cast(SUM_TYPE))
        .filter("difference != 0")
    )


def cancelled_trip_spend(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum the paid, refunded and outstanding amounts of cancelled trips per agency.

    A trip key counts as cancelled if all its trips are, and is attributed to the agency of the trip
    with the smallest id. A refund offsets only payments for the same trip.
    """
    cancelled = (
        drop_null_rows(trips, ["trip_key"])
        .groupBy("trip_key")
        .agg(
            F.min_by("agency_name", "trip_id").alias("agency_name"),
            F.every(fold("status").eqNullSafe("nao realizada")).alias("cancelled"),
        )
        .filter("cancelled")
    )
    is_refund = fold("payment_type").eqNullSafe("restituicao")
    amount = F.col("amount")
    payment_totals = payments.groupBy("trip_key").agg(
        F.sum(F.when(~is_refund, amount)).alias("paid"),
        F.sum(F.when(is_refund, amount)).alias("refunded"),
    )
    paid = F.zeroifnull("paid")
    refunded = F.zeroifnull("refunded")
    return (
        cancelled.join(payment_totals, "trip_key", "left")
        .groupBy("agency_name")
        .agg(
            F.count("*").alias("cancelled_trips"),
            F.count_if(paid > refunded).alias("unsettled_trips"),
            money_sum(paid).alias("paid_sum"),
            money_sum(refunded).alias("refunded_sum"),
            money_sum(F.greatest(paid - refunded, F.lit(0))).alias("outstanding_sum"),
        )
    )


def find_outlier_trips(trips: DataFrame, percent: int = 95) -> DataFrame:
    """Return trips above their agency's exact ``percent`` quantile of duration, cost or both."""
    measures = ["duration_days", "total_amount"]
    trips = materialize(trips.select("trip_id", "agency_name", *measures))
    unpivoted = trips.unpivot("agency_name", measures, "measure", "value")

    def get_threshold(measure: str) -> Column:
        return quantile(F.when(F.col("measure") == measure, F.col("value")), percent)

    thresholds = (
        cumulative_counts(unpivoted, ["agency_name", "measure"], "value")
        .groupBy("agency_name")
        .agg(
            get_threshold("duration_days").cast("bigint").alias("duration_limit"),
            get_threshold("total_amount").cast(TRIP_TOTAL_TYPE).alias("cost_limit"),
        )
    )
    is_long = F.col("duration_days") > F.col("duration_limit")
    is_costly = F.col("total_amount") > F.col("cost_limit")
    finding = (
        F.when(is_long & is_costly, "both").when(is_long, "long").otherwise("costly")
    )
    return (
        salted_join(
            trips, materialize(thresholds), ["agency_name"], spread_by="trip_id"
        )
        .filter(is_long | is_costly)
        .select(
            *trips.columns, "duration_limit", "cost_limit", finding.alias("finding")
        )
    )


def trip_itineraries(typed_legs: DataFrame) -> DataFrame:
    """Summarize each trip's numbered legs: first origin, last destination and broken connections.

    Legs are merged within blocks of sequence numbers and then across blocks, so the legs of a very
    large trip are never sorted in a single window partition.
    """
    leg_key = ["trip_key", "leg_sequence"]
    legs = dedup_first(drop_null_rows(typed_legs, leg_key), leg_key, ["row_id"]).select(
        *leg_key,
        F.shiftright("leg_sequence", _BLOCK_BITS).alias("block"),
        F.lit(1).alias("leg_count"),
        F.col("origin").alias("first_origin"),
        F.col("destination").alias("last_destination"),
        F.lit(0).alias("break_count"),
    )
    blocks = _merge_itinerary_segments(legs, ["trip_key", "block"], "leg_sequence")
    is_round_trip = _same_city(F.col("first_origin"), F.col("last_destination"))
    return _merge_itinerary_segments(blocks, ["trip_key"], "block").withColumn(
        "round_trip", is_round_trip
    )


def _same_city(left: Column, right: Column) -> Column:
    # Most city names match exactly, and an equality check is far cheaper than normalization.
    return F.when(left == right, True).otherwise(fold(left) == fold(right))


def _merge_itinerary_segments(
    segments: DataFrame, keys: list[str], order: str
) -> DataFrame:
    """Merge each group's consecutive itinerary segments into one, counting broken connections."""
    prev_destination = F.lag("last_destination").over(
        Window.partitionBy(*keys).orderBy(order)
    )
    is_disconnected = ~_same_city(F.col("arrived_at"), F.col("first_origin"))
    return (
        segments.withColumn("arrived_at", prev_destination)
        .groupBy(*keys)
        .agg(
            F.sum("leg_count").alias("leg_count"),
            F.min_by("first_origin", order).alias("first_origin"),
            F.max_by("last_destination", order).alias("last_destination"),
            (F.sum("break_count") + F.count_if(is_disconnected)).alias("break_count"),
        )
    )


def legs_outside_trip_dates(trips: DataFrame, typed_legs: DataFrame) -> DataFrame:
    """Return trips with legs that depart before the trip's start date or after its end date.

    Avoids joining trips to individual legs. Instead, a running count of each key's daily departures
    is evaluated on the day before the start and on the end date of each of its distinct periods.
    """
    period_key = ["trip_key", "start_date", "end_date"]
    trips = materialize(filter_valid_date_trips(trips).select("trip_id", *period_key))
    departures = (
        drop_null_rows(typed_legs, ["origin_date"])
        .groupBy("trip_key", "origin_date")
        .agg(F.count("*").alias("legs"), F.col("origin_date").alias("day"))
    )
    boundary_day = F.explode(F.array(F.date_sub("start_date", 1), "end_date")).alias(
        "day"
    )
    boundaries = (
        trips.select(period_key)
        .distinct()
        .select("*", boundary_day, F.lit(0).alias("legs"))
    )

    trip_window = Window.partitionBy("trip_key")
    timeline = union_all([departures, boundaries]).select(
        *period_key,
        F.sum("legs").over(trip_window.orderBy("day")).alias("departed"),
        F.sum("legs").over(trip_window).alias("leg_count"),
        F.datediff("start_date", F.min("origin_date").over(trip_window)).alias(
            "days_early"
        ),
        F.datediff(F.max("origin_date").over(trip_window), "end_date").alias(
            "days_late"
        ),
    )
    findings = (
        timeline.filter("days_early > 0 OR days_late > 0")
        .groupBy(*period_key, "leg_count")
        .agg(
            F.min("departed").alias("early_legs"),
            (F.col("leg_count") - F.max("departed")).alias("late_legs"),
            F.max(F.greatest("days_early", "days_late")).alias("max_days_off"),
        )
    )
    flagged_trips = salted_join(trips, findings, period_key, spread_by="trip_id")
    return flagged_trips.select("trip_id", *findings.drop("trip_key").columns)


def destination_list_mismatch(trips: DataFrame, typed_legs: DataFrame) -> DataFrame:
    """Return trips that list cities no leg reaches, or whose legs reach unlisted cities.

    City names are normalized. The first leg's origin (``home``) need not be listed, and trips that
    list no city are skipped. Legs are aggregated to their distinct cities before the join to trips.
    """
    entries = F.filter(F.split("destinations", ","), lambda entry: entry.contains("/"))
    cities = F.transform(entries, lambda entry: fold(F.substring_index(entry, "/", 1)))
    parsed_trips = with_columns_evaluated_once(
        trips, {"listed": F.array_remove(cities, "")}
    )

    leg_sort_key = F.struct(
        F.isnull("leg_sequence").alias("unnumbered"), "leg_sequence", "row_id", "origin"
    )
    itineraries = (
        typed_legs.groupBy("trip_key", "destination")
        .agg(F.count("*").alias("legs"), F.min(leg_sort_key).alias("first"))
        .groupBy("trip_key")
        .agg(
            F.sum("legs").alias("legs"),
            fold(F.min("first")["origin"]).alias("home"),
            F.array_remove(F.collect_set(fold("destination")), "").alias("reached"),
        )
    )

    def format_difference(left: Column, right: Column) -> Column:
        return F.nullif(
            F.array_join(F.sort_array(F.array_except(left, right)), ", "), F.lit("")
        )

    listed = F.col("listed")
    reached = F.coalesce("reached", F.array())
    joined = parsed_trips.filter("size(listed) > 0").join(
        itineraries, "trip_key", "left"
    )
    differences = {
        "not_reached": format_difference(listed, reached),
        "not_listed": format_difference(reached, F.array_append(listed, F.col("home"))),
    }
    mismatches = with_columns_evaluated_once(joined, differences).dropna(
        "all", subset=list(differences)
    )
    return mismatches.select(
        "trip_id", F.zeroifnull("legs").alias("leg_count"), *differences
    )


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips that start before an earlier trip by the same traveler has ended.

    The window runs over a traveler's distinct date ranges rather than their trips, which bounds the
    partition size. Among trips with the same date range, all but the first also overlap the first.
    """
    traveler_key = ["agency_name", "traveler_name"]
    date_cols = ["start_date", "end_date"]
    trips = materialize(
        filter_valid_date_trips(filter_named_trips(trips)).select(
            "trip_id", *traveler_key, *date_cols
        )
    )
    prior_window = (
        Window.partitionBy(traveler_key)
        .orderBy(date_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        trips.groupBy(*traveler_key, *date_cols)
        .agg(F.min("trip_id").alias("first_trip"), F.count("*").alias("trips"))
        .withColumn("back_on", F.max("end_date").over(prior_window))
        .filter("start_date < back_on OR trips > 1")
    )
    busy_until = F.when(
        F.col("trip_id") == F.col("first_trip"), F.col("back_on")
    ).otherwise(F.greatest("back_on", "end_date"))
    overlap_days = F.datediff(F.least("end_date", "busy_until"), "start_date").alias(
        "overlap_days"
    )
    return (
        salted_join(trips, periods, [*traveler_key, *date_cols], spread_by="trip_id")
        .withColumn("busy_until", busy_until)
        .filter("start_date < busy_until")
        .select("trip_id", *traveler_key, "start_date", "busy_until", overlap_days)
    )


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find identical positive payments within a load and compute the potential overpayment.

    ``payments`` must include ``row_id`` and ``load_id``.
    """
    return (
        payments.filter("amount > 0")
        .groupBy("load_id", "trip_key", "payment_type", "amount")
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("first_row_id"))
        .filter("copies > 1")
        .withColumn(
            "excess_amount", (F.col("amount") * (F.col("copies") - 1)).cast(SUM_TYPE)
        )
    )


def tickets_without_leg(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Return tickets whose route matches no leg of their trip, noting whether it has any legs.

    ``tickets`` must include ``row_id``, ``origin`` and ``destination``.
    """
    normalized = {"from_city": fold("origin"), "to_city": fold("destination")}
    route_key = ["trip_key", *normalized]
    tickets = materialize(
        drop_null_rows(tickets, ["origin", "destination"]).withColumns(normalized)
    )
    leg_routes = (
        with_columns_evaluated_once(legs, normalized).select(*route_key).distinct()
    )
    unmatched = salted_join(
        tickets, leg_routes, route_key, "left_anti", spread_by="row_id"
    )

    keys_with_legs = (
        legs.select("trip_key").distinct().withColumn("finding", F.lit("other_route"))
    )
    hot_keys = find_hot_keys(tickets, ["trip_key"])
    findings = salted_join(
        unmatched,
        keys_with_legs,
        ["trip_key"],
        "left",
        spread_by="row_id",
        hot=hot_keys,
    )
    finding = F.coalesce("finding", F.lit("no_legs")).alias("finding")
    return findings.select(
        "row_id", "trip_key", "origin", "destination", "fare", finding
    )


def monetary_unit_sample(
    payments: DataFrame, interval: Decimal = Decimal(50_000)
) -> DataFrame:
    """Sample the payments that contain every ``interval``-th monetary unit, in ingestion order.

    ``payments`` must include ``row_id``. ``hits`` is the number of sampled units in the payment.
    """
    amounts = materialize(
        payments.filter("amount > 0").select("row_id", "trip_key", "amount")
    )
    totals = running_total(amounts, "running_amount", F.col("amount"), "row_id")
    cumulative = F.col("running_amount").cast(SUM_TYPE)
    step = F.lit(interval)
    hits = integer_divide(cumulative, step) - integer_divide(
        cumulative - F.col("amount"), step
    )
    return totals.withColumns({"running_amount": cumulative, "hits": hits}).filter(
        "hits > 0"
    )
