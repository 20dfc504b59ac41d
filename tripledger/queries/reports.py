"""Entry points for the reports on spending, fares and the travel network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.plans import fares, network, sketches, spending
from tripledger.queries.support import read_silver, stored
from tripledger.schema import LEGS, PAYMENTS, TICKETS, TRIPS
from tripledger.sources.dataset import read_raw


def agency_cost_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and restated agency costs and ranks.

    The restatement parses thousands separators and subtracts refunds.
    """
    return spending.agency_cost_restated(read_raw(spark, data_dir, TRIPS))


def destination_cost_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip cost per destination, counting each trip once."""
    trips = read_silver(spark, data_dir, TRIPS)
    legs = read_silver(spark, data_dir, LEGS)
    return spending.destination_cost_per_trip(trips, legs)


def late_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag, in months, until all trips of a travel month are loaded."""
    return spending.late_trip_profile(read_silver(spark, data_dir, TRIPS, "loaded_at"))


def trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trip fact table with leg, ticket and payment totals."""
    silver_dfs = (
        read_silver(spark, data_dir, feed) for feed in (TRIPS, LEGS, PAYMENTS, TICKETS)
    )
    return stored("trip_facts", spending.trip_facts(*silver_dfs))


def agency_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost per agency with year-to-date total, month-over-month change and rank."""
    return spending.agency_monthly_spend(read_silver(spark, data_dir, TRIPS))


def agency_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost and its four components by agency, year and status, with subtotals."""
    return spending.agency_spend_rollup(read_silver(spark, data_dir, TRIPS))


def payer_agency_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment flows from paying agencies to the agencies whose trips they fund."""
    payments = read_silver(spark, data_dir, PAYMENTS, "paying_agency")
    return spending.payer_agency_flows(read_silver(spark, data_dir, TRIPS), payments)


def top_travelers_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five travelers by total cost in each agency."""
    return spending.top_travelers_by_agency(read_silver(spark, data_dir, TRIPS))


def top_trips_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three trips by cost for each destination."""
    trips = read_silver(spark, data_dir, TRIPS)
    legs = read_silver(spark, data_dir, LEGS)
    return spending.top_trips_by_destination(trips, legs)


def daily_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, starting and ending trips by agency and day."""
    return spending.daily_trips_under_way(read_silver(spark, data_dir, TRIPS))


def route_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare statistics by route and transport mode, including spend above the median."""
    tickets = read_silver(
        spark, data_dir, TICKETS, "origin", "destination", "transport_mode"
    )
    return fares.route_fare_stats(tickets)


def ticket_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare by urgency and lead time (days from ticket issue to trip start)."""
    tickets = read_silver(spark, data_dir, TICKETS, "issue_date")
    return fares.ticket_lead_time(read_silver(spark, data_dir, TRIPS), tickets)


def city_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each city in the graph of trip legs."""
    return network.city_hub_rank(read_silver(spark, data_dir, LEGS))


def cheapest_fare_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest path over ticketed routes from the busiest city to every other city."""
    tickets = read_silver(spark, data_dir, TICKETS, "origin", "destination")
    return network.cheapest_fare_paths(tickets)


def approx_distinct_travelers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct travelers from stored sketches by agency and year, agency, and overall."""
    sketch_df = sketches.traveler_sketches(read_silver(spark, data_dir, TRIPS))
    return sketches.estimate_distinct_travelers(stored("traveler_sketches", sketch_df))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per payment type."""
    return sketches.estimate_payment_quantiles(read_silver(spark, data_dir, PAYMENTS))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent city pairs with approximate leg counts."""
    return sketches.estimate_frequent_routes(read_silver(spark, data_dir, LEGS))
