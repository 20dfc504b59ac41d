"""Ticket fare statistics by route and booking lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.money import SUM_TYPE, mean_amount, money_sum
from tripledger.functions.text import fold
from tripledger.operators.columns import drop_null_rows
from tripledger.operators.conform import parse_date_columns
from tripledger.operators.joins import find_hot_keys, salted_join
from tripledger.operators.quantiles import (
    cumulative_counts,
    quantile,
    at_or_above_quantile,
)
from tripledger.runtime import materialize

# Inclusive upper bound of each lead-time band, in days. The last band is unbounded.
_LEAD_BANDS = {"after_start": -1, "0-2": 2, "3-6": 6, "7-14": 14, "15-29": 29}
_LAST_LEAD_BAND = "30+"


def route_fare_stats(tickets: DataFrame) -> DataFrame:
    """Compute exact fare quantiles and total excess over the median per normalized route and mode.

    ``tickets`` must include ``origin``, ``destination`` and ``transport_mode``. Fares of 0 are
    excluded because they represent unparseable values.
    """
    route_cols = ["origin", "destination", "transport_mode"]
    priced_tickets = drop_null_rows(tickets, ["origin", "destination"]).filter(
        "fare > 0"
    )
    fare_counts = cumulative_counts(
        priced_tickets.withColumns({c: fold(c) for c in route_cols}), route_cols, "fare"
    )

    median = quantile("fare", 50)
    upper_half_count = F.when(at_or_above_quantile(50), F.col("rows"))
    excess = F.sum(F.col("fare") * upper_half_count) - median * F.sum(upper_half_count)
    return fare_counts.groupBy(*route_cols).agg(
        F.sum("rows").alias("ticket_count"),
        F.min("fare").alias("min_fare"),
        median.alias("median_fare"),
        quantile("fare", 90).alias("p90_fare"),
        F.max("fare").alias("max_fare"),
        excess.cast(SUM_TYPE).alias("excess_sum"),
    )


def ticket_lead_time(trips: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute the mean fare by trip urgency and lead time (days from ticket issue to trip start).

    ``tickets`` must include ``issue_date``. Both sides are pre-aggregated by key and date before
    the join, and hot keys are salted by issue date to spread them across tasks.
    """
    priced_tickets = parse_date_columns(tickets.filter("fare > 0"), ["issue_date"])
    priced_tickets = materialize(
        priced_tickets.select("trip_key", "issue_date", "fare")
    )
    ticket_totals = priced_tickets.groupBy("trip_key", "issue_date").agg(
        F.count("*").alias("tickets"), F.sum("fare").alias("fares")
    )
    urgent_flag = fold("urgent")
    urgency = F.when(urgent_flag == "sim", "urgent").when(
        urgent_flag == "nao", "regular"
    )
    trip_counts = (
        trips.withColumn("urgency", urgency.otherwise("unknown"))
        .groupBy("trip_key", "start_date", "urgency")
        .agg(F.count("*").alias("trips"))
    )

    lead_days = F.datediff("start_date", "issue_date")
    band = F.when(F.isnull(lead_days), "unknown")
    for label, max_days in _LEAD_BANDS.items():
        band = band.when(lead_days <= max_days, label)
    hot_keys = find_hot_keys(priced_tickets, ["trip_key"])
    band_totals = (
        salted_join(
            ticket_totals,
            trip_counts,
            ["trip_key"],
            spread_by="issue_date",
            hot=hot_keys,
        )
        .groupBy("urgency", band.otherwise(_LAST_LEAD_BAND).alias("lead_band"))
        .agg(
            F.sum(F.col("tickets") * F.col("trips")).alias("ticket_count"),
            money_sum(F.col("fares") * F.col("trips")).alias("fare_sum"),
        )
    )
    return band_totals.withColumn(
        "avg_fare", mean_amount(F.col("fare_sum"), F.col("ticket_count"))
    )
