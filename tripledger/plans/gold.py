"""The gold stage: seven business reporting tables computed from silver.

The grouped rankings accept the options of ``RankingTable.of``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.money import SUM_TYPE
from tripledger.operators.columns import union_labelled
from tripledger.operators.ranking import ranking_order, top_k
from tripledger.operators.tallies import (
    count_children,
    merge_normalized_subjects,
    tally,
    tally_mean,
    aggregate_parent_child_join,
)
from tripledger.schema import LEGS, PAYMENTS, TRIPS
from tripledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class GoldTable:
    """A gold table: the top ``k`` values of column ``subject``, ranked by the metric ``figure``."""

    name: str
    subject: str
    figure: str
    k: int

    @property
    def table(self) -> str:
        return f"gold_{self.name}"


@dataclass(frozen=True)
class RankingTable(GoldTable):
    """A gold table whose metric is computed by ``measure`` from grouped aggregates."""

    measure: Callable[[], Column]

    def of(
        self,
        aggregates: DataFrame,
        k: int | None = None,
        fold_text: bool = False,
        skip_null: bool = False,
    ) -> DataFrame:
        """Rank ``aggregates``, breaking ties by ascending subject with nulls last.

        ``k`` overrides the row limit, ``fold_text`` makes name matching case- and
        accent-insensitive, and ``skip_null`` excludes the group with a null subject.
        """
        if skip_null:
            aggregates = aggregates.filter(F.isnotnull("subject"))
        if fold_text:
            aggregates = merge_normalized_subjects(aggregates)
        metrics = aggregates.select("subject", self.measure()).toDF(
            self.subject, self.figure
        )
        return top_k(metrics, self.figure, self.subject, k or self.k)


def _total_amount() -> Column:
    return F.col("amount_sum")


def _row_count() -> Column:
    return F.col("row_count")


TOP_AGENCIES = RankingTable(
    "top_agencies", "agency_name", "total_cost", 5, _total_amount
)
TOP_DESTINATIONS = RankingTable(
    "top_destinations", "destination", "avg_cost", 3, tally_mean
)
LONGEST_TRIP = GoldTable("longest_trip", "trip_id", "duration_days", 1)
TOP_PAYMENT_TYPE = RankingTable(
    "top_payment_type", "payment_type", "avg_amount", 1, tally_mean
)
TOP_TRANSPORT_MODE = RankingTable(
    "top_transport_mode", "transport_mode", "leg_count", 1, _row_count
)
TOP_STATE = RankingTable(
    "top_destination_state", "destination_state", "leg_count", 1, _row_count
)
TOP_SPENDER = RankingTable("top_spender", "agency_name", "total_paid", 1, _total_amount)

RANKINGS = (
    TOP_AGENCIES,
    TOP_DESTINATIONS,
    TOP_PAYMENT_TYPE,
    TOP_TRANSPORT_MODE,
    TOP_STATE,
    TOP_SPENDER,
)
GOLD_TABLES = (*RANKINGS, LONGEST_TRIP)


def top_agencies(trips: DataFrame, **options: Any) -> DataFrame:
    """Return the five agencies with the highest total trip cost."""
    return TOP_AGENCIES.of(tally(trips, "agency_name", "total_amount"), **options)


def aggregate_destination_costs(
    trips: DataFrame, legs: DataFrame, per_trip: bool = False
) -> DataFrame:
    """Aggregate trip costs by destination. A trip counts once per leg unless ``per_trip`` is set."""
    visits = count_children(legs, "trip_key", "destination")
    if per_trip:
        visits = visits.withColumn("children", F.lit(1))
    return aggregate_parent_child_join(tally(trips, "trip_key", "total_amount"), visits)


def top_destinations(
    trips: DataFrame, legs: DataFrame, per_trip: bool = False, **options: Any
) -> DataFrame:
    """Return the top three destinations by mean cost from ``aggregate_destination_costs``."""
    return TOP_DESTINATIONS.of(
        aggregate_destination_costs(trips, legs, per_trip), **options
    )


def longest_trip(trips: DataFrame, k: int = LONGEST_TRIP.k) -> DataFrame:
    """Return the longest trip by duration and its cost, breaking ties by ascending trip id."""
    trip_details = trips.select(
        "trip_id", "traveler_name", "agency_name", "duration_days", "total_amount"
    )
    return top_k(trip_details, LONGEST_TRIP.figure, LONGEST_TRIP.subject, k)


def top_payment_type(payments: DataFrame, **options: Any) -> DataFrame:
    """Return the payment type with the highest mean amount."""
    return TOP_PAYMENT_TYPE.of(tally(payments, "payment_type", "amount"), **options)


def top_transport_mode(legs: DataFrame, **options: Any) -> DataFrame:
    """Return the transport mode with the most legs."""
    return TOP_TRANSPORT_MODE.of(tally(legs, "transport_mode"), **options)


def top_destination_state(legs: DataFrame, **options: Any) -> DataFrame:
    """Return the destination state with the most legs."""
    return TOP_STATE.of(tally(legs, "destination_state"), **options)


def top_spender(trips: DataFrame, **options: Any) -> DataFrame:
    """Return the agency with the highest total trip cost. Payments are not used."""
    return TOP_SPENDER.of(tally(trips, "agency_name", "total_amount"), **options)


def compute_rankings(
    trips: DataFrame,
    legs: DataFrame,
    payments: DataFrame,
    per_trip: bool = False,
    **options: Any,
) -> dict[GoldTable, DataFrame]:
    """Compute all gold tables except the longest trip."""
    return {
        TOP_AGENCIES: top_agencies(trips, **options),
        TOP_DESTINATIONS: top_destinations(trips, legs, per_trip, **options),
        TOP_PAYMENT_TYPE: top_payment_type(payments, **options),
        TOP_TRANSPORT_MODE: top_transport_mode(legs, **options),
        TOP_STATE: top_destination_state(legs, **options),
        TOP_SPENDER: top_spender(trips, **options),
    }


def write_gold_tables(
    warehouse: Warehouse, results: Mapping[GoldTable, DataFrame]
) -> None:
    warehouse.replace_all({gold_table.table: df for gold_table, df in results.items()})


def read_gold_table(warehouse: Warehouse, gold_table: GoldTable) -> DataFrame:
    """Read a stored gold table in rank order."""
    return warehouse.read(gold_table.table).orderBy(
        ranking_order(gold_table.figure, gold_table.subject)
    )


def build_gold(
    warehouse: Warehouse,
    fold_text: bool = False,
    skip_null: bool = False,
    per_trip: bool = False,
) -> None:
    """Rebuild the seven gold tables from the stored silver tables.

    See ``RankingTable.of`` and ``aggregate_destination_costs`` for the options.
    """
    trips, *child_dfs = (
        warehouse.read(feed.silver_table) for feed in (TRIPS, LEGS, PAYMENTS)
    )
    rankings = compute_rankings(
        trips, *child_dfs, per_trip, fold_text=fold_text, skip_null=skip_null
    )
    write_gold_tables(warehouse, {**rankings, LONGEST_TRIP: longest_trip(trips)})


def summarize_gold_tables(results: Mapping[GoldTable, DataFrame]) -> DataFrame:
    """Union gold results into rows of ``gold_table``, ``rank_no``, ``subject`` and ``figure``."""

    def select_metrics(gold_table: GoldTable) -> DataFrame:
        metrics = results[gold_table].select(
            gold_table.subject, F.col(gold_table.figure).cast(SUM_TYPE)
        )
        return metrics.toDF("subject", "figure")

    df = union_labelled(
        "gold_table",
        {gold_table.name: select_metrics(gold_table) for gold_table in results},
    )
    rank_window = Window.partitionBy("gold_table").orderBy(
        ranking_order("figure", "subject")
    )
    rank_no = F.row_number().over(rank_window).alias("rank_no")
    return df.select("gold_table", rank_no, "subject", "figure")


def gold_report(warehouse: Warehouse) -> DataFrame:
    """Apply ``summarize_gold_tables`` to the seven stored gold tables."""
    return summarize_gold_tables(
        {gold_table: warehouse.read(gold_table.table) for gold_table in GOLD_TABLES}
    )
