"""Spend reports by agency, traveler, period and destination. Inputs are silver unless named raw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.money import SUM_TYPE, money_sum
from tripledger.operators.columns import drop_null_rows, union_all
from tripledger.operators.joins import salted_join
from tripledger.operators.ordered import with_rank
from tripledger.operators.ranking import ranking_order, dedup_first, top_k_per_group
from tripledger.operators.tallies import tally_mean
from tripledger.plans.gold import aggregate_destination_costs
from tripledger.plans.silver import (
    clean_amounts,
    filter_valid_date_trips,
    kept_rows,
    filter_named_trips,
    cast_trip_rows,
)
from tripledger.runtime import materialize
from tripledger.schema import TRIP_AMOUNTS, TRIPS


def _aggregate_count_and_cost(trips: DataFrame, *keys: Column | str) -> DataFrame:
    return trips.groupBy(*keys).agg(
        F.count("*").alias("trip_count"), money_sum("total_amount").alias("total_cost")
    )


def agency_cost_restated(raw_trips: DataFrame) -> DataFrame:
    """Compute each agency's cost and rank, both as reported and with two known errors corrected.

    The restated cost parses thousands separators and subtracts refunds.
    """
    reported_columns = {f"reported_{name}": F.col(name) for name in TRIP_AMOUNTS}
    df = clean_amounts(
        kept_rows(raw_trips, TRIPS).withColumns(reported_columns),
        list(reported_columns),
    )
    trips = cast_trip_rows(
        df, keep=list(reported_columns), thousands=".", subtract_refunds=True
    )
    costs = trips.groupBy("agency_name").agg(
        F.count("*").alias("trip_count"),
        money_sum(sum(map(F.col, reported_columns))).alias("reported_cost"),
        money_sum("total_amount").alias("restated_cost"),
    )
    ranked = with_rank(materialize(costs), "reported_rank", "reported_cost")
    return with_rank(ranked, "restated_rank", "restated_cost")


def destination_cost_per_trip(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Rank destinations by average trip cost, counting each trip once per destination."""
    costs = aggregate_destination_costs(
        trips, drop_null_rows(legs, ["destination"]), per_trip=True
    )
    avg_costs = costs.select("subject", "row_count", tally_mean())
    avg_costs = materialize(avg_costs.toDF("destination", "trip_count", "avg_cost"))
    return with_rank(avg_costs, "cost_rank", "avg_cost")


def late_trip_profile(trips: DataFrame) -> DataFrame:
    """Aggregate trips by start month and load delay in months, with the cumulative share loaded.

    ``trips`` must include ``loaded_at``.
    """
    start_month = F.trunc("start_date", "month")
    months_late = F.months_between(
        F.trunc(F.to_date("loaded_at"), "month"), start_month
    )
    arrivals = _aggregate_count_and_cost(
        drop_null_rows(trips, ["start_date"]),
        start_month.alias("start_month"),
        months_late.cast("int").alias("months_late"),
    )
    month_window = Window.partitionBy("start_month")
    share = F.sum("trip_count").over(month_window.orderBy("months_late")) / F.sum(
        "trip_count"
    ).over(month_window)
    return arrivals.withColumn("share_arrived", share)


def trip_facts(
    trips: DataFrame, legs: DataFrame, payments: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Build one wide fact row per trip with the counts and sums of its legs, tickets and payments.

    All child rows are pre-aggregated to one row per key, so only one join is needed.
    """
    visits = legs.groupBy("trip_key", "destination").agg(F.count("*").alias("legs"))
    children = union_all(
        [
            visits,
            tickets.select("trip_key", "fare"),
            payments.select("trip_key", "amount"),
        ]
    )
    metrics = {
        "leg_count": F.sum("legs"),
        "destination_count": F.count("destination"),
        "ticket_count": F.count("fare"),
        "fare_sum": money_sum("fare"),
        "payment_count": F.count("amount"),
        "paid_sum": money_sum("amount"),
    }
    totals = children.groupBy("trip_key").agg(
        *(c.alias(name) for name, c in metrics.items())
    )
    trip_columns = ["trip_id", "agency_name", "start_date", "total_amount"]
    trips = materialize(trips.select(*trip_columns, "trip_key"))
    facts = salted_join(trips, totals, ["trip_key"], "left", spread_by="trip_id")
    return facts.select(
        *trip_columns, *(F.zeroifnull(name).alias(name) for name in metrics)
    )


def agency_monthly_spend(trips: DataFrame) -> DataFrame:
    """Sum cost per agency and start month, with YTD total, month-over-month change and rank."""
    monthly_totals = _aggregate_count_and_cost(
        drop_null_rows(trips, ["start_date"]),
        "agency_name",
        F.trunc("start_date", "month").alias("start_month"),
    )
    agency_window = Window.partitionBy("agency_name").orderBy("start_month")
    year_window = Window.partitionBy("agency_name", F.year("start_month")).orderBy(
        "start_month"
    )
    month_window = Window.partitionBy("start_month").orderBy(F.desc("total_cost"))
    is_consecutive = F.lag("start_month").over(agency_window) == F.add_months(
        "start_month", -1
    )
    change = F.when(
        is_consecutive, F.col("total_cost") - F.lag("total_cost").over(agency_window)
    )
    return monthly_totals.withColumn("cost_change", change.cast(SUM_TYPE)).select(
        *monthly_totals.columns,
        F.sum("total_cost").over(year_window).cast(SUM_TYPE).alias("year_to_date"),
        "cost_change",
        F.rank().over(month_window).alias("month_rank"),
    )


def agency_spend_rollup(trips: DataFrame) -> DataFrame:
    """Sum cost and its components by agency, start year and status, with subtotals and a total."""
    keys = ["agency_name", "start_year", "status"]
    sum_columns = {name.replace("_amount", "_sum"): name for name in TRIP_AMOUNTS}
    sum_columns["total_cost"] = "total_amount"
    # Pre-aggregate at the finest grain so the rollup does not replicate each trip per level.
    base_totals = (
        trips.withColumn("start_year", F.year("start_date"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trips"),
            *(F.sum(sum_columns[name]).alias(name) for name in sum_columns),
        )
    )
    levels = F.lit(["status", "year", "agency", "all"])
    totals = base_totals.rollup(*keys).agg(
        F.get(levels, F.bit_count(F.grouping_id())).alias("rollup_level"),
        F.sum("trips").alias("trip_count"),
        *(money_sum(name).alias(name) for name in sum_columns),
    )
    return totals.select("rollup_level", *keys, "trip_count", *sum_columns)


def payer_agency_flows(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum payments by paying agency and trip agency, with each sum's share of the payer's total.

    ``payments`` must include ``paying_agency``. When trips share a key, payments are attributed to
    the one with the smallest id. Payments with no matching trip have a null ``agency_name``.
    """
    keyed_trips = drop_null_rows(trips, ["trip_key"]).select(
        "trip_key", "trip_id", "agency_name"
    )
    agency_lookup = dedup_first(keyed_trips, ["trip_key"], ["trip_id"])
    payment_totals = payments.groupBy("trip_key", "paying_agency").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("paid")
    )
    flows = (
        payment_totals.join(agency_lookup, "trip_key", "left")
        .groupBy("paying_agency", "agency_name")
        .agg(
            F.sum("payments").alias("payment_count"),
            money_sum("paid").alias("paid_sum"),
        )
    )
    payer_total = F.sum("paid_sum").over(Window.partitionBy("paying_agency"))
    share = F.try_divide(F.col("paid_sum").cast("double"), payer_total.cast("double"))
    return flows.withColumn("payer_share", share)


def top_travelers_by_agency(trips: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` named travelers with the highest total cost in each agency."""
    travelers = (
        filter_named_trips(trips)
        .groupBy("agency_name", "traveler_name")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("duration_days").alias("total_days"),
            money_sum("total_amount").alias("total_cost"),
        )
    )
    top_travelers = top_k_per_group(
        travelers, ["agency_name"], ranking_order("total_cost", "traveler_name"), k
    )
    return top_travelers.select("agency_name", "rank_no", *travelers.columns[1:])


def top_trips_by_destination(
    trips: DataFrame, legs: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` most expensive trips per destination, with their leg counts to it."""
    trip_columns = ["trip_id", "agency_name", "total_amount"]
    cost_order = ranking_order("total_amount", "trip_id")
    # Trips that share a key have the same destinations, so only the top k per key can qualify.
    candidates = top_k_per_group(
        trips.select("trip_key", *trip_columns), ["trip_key"], cost_order, k
    )
    visits = (
        drop_null_rows(legs, ["destination"])
        .groupBy("trip_key", "destination")
        .agg(F.count("*").alias("leg_count"))
    )
    top_trips = top_k_per_group(
        visits.join(candidates, "trip_key"), ["destination"], cost_order, k
    )
    return top_trips.select("destination", "rank_no", *trip_columns, "leg_count")


def daily_trips_under_way(trips: DataFrame) -> DataFrame:
    """Count active, starting and ending trips per agency and day.

    Trips are pre-aggregated to daily start and end counts, so long trips cost no more to process
    than short ones, and the window has at most one row per agency and calendar day.
    """

    def build_event(date_column: str, starts: int, ends: int) -> Column:
        return F.struct(
            F.col(date_column).alias("day"),
            F.lit(starts).alias("s"),
            F.lit(ends).alias("e"),
        )

    events = F.inline(
        F.array(build_event("start_date", 1, 0), build_event("end_date", 0, 1))
    )
    daily_counts = (
        filter_valid_date_trips(trips)
        .select("agency_name", events)
        .groupBy("agency_name", "day")
        .agg(F.sum("s").alias("starting"), F.sum("e").alias("ending"))
    )
    agency_window = Window.partitionBy("agency_name").orderBy("day")
    spans = daily_counts.withColumns(
        {
            "overnight": F.sum(F.col("starting") - F.col("ending")).over(agency_window),
            "next_day": F.lead("day").over(agency_window),
        }
    )
    span_days = F.when(F.col("overnight") > 0, F.datediff("next_day", "day")).otherwise(
        1
    )
    gap_filled = spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), span_days - 1))
    )
    start_count, end_count = (
        F.when(F.col("offset") == 0, F.col(name)).otherwise(0)
        for name in ("starting", "ending")
    )
    return gap_filled.select(
        "agency_name",
        F.date_add("day", "offset").alias("travel_day"),
        (F.col("overnight") + end_count).alias("trips_under_way"),
        start_count.alias("trips_starting"),
        end_count.alias("trips_ending"),
    )
