"""Data-quality reports on the raw layer: constraint violations, rejected rows and coerced values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.money import money_sum
from tripledger.functions.parsing import day_first_date, signed_amount
from tripledger.functions.text import fold
from tripledger.operators import constraints
from tripledger.operators.columns import drop_null_rows, union_all, union_labelled
from tripledger.operators.constraints import Rule
from tripledger.operators.joins import salted_join
from tripledger.operators.profiling import count_column_values, profile_columns
from tripledger.operators.ranking import ranking_order
from tripledger.plans import declared
from tripledger.plans.layers import union_feeds
from tripledger.plans.silver import (
    kept_rows,
    require_trip_key,
    trip_key,
    filter_valid_trips,
)
from tripledger.runtime import materialize
from tripledger.schema import (
    CHILD_FEEDS,
    LEGS,
    PAYMENTS,
    TICKETS,
    TRIP_AMOUNTS,
    TRIP_DATES,
    TRIPS,
    Feed,
)
from tripledger.sources.warehouse import Warehouse

RawLayer = Mapping[Feed, DataFrame]

_COERCED_COLUMNS = {
    TRIPS: (*TRIP_DATES, *TRIP_AMOUNTS),
    PAYMENTS: ("amount",),
    TICKETS: ("fare",),
}


def find_trip_key_conflicts(raw_trips: DataFrame) -> DataFrame:
    """Return trip rows with a null or duplicate id, including the first occurrence."""
    conflicts = constraints.check_primary_key(raw_trips, ["trip_id"], "row_id")
    return conflicts.select("row_id", "trip_id", "problem", "copies")


def find_leg_sequence_conflicts(raw_legs: DataFrame) -> DataFrame:
    """Return legs with a duplicate trip key and sequence number, including the first occurrence."""
    keys = ["trip_key", "leg_sequence"]
    legs = materialize(declared.cast_child_rows(raw_legs, LEGS).select("row_id", *keys))
    conflicts = constraints.check_unique(legs, keys, "row_id")
    return conflicts.select("row_id", *keys, "copies")


def _find_rule_violations(
    raw: RawLayer, get_rules: Callable[[Feed], Sequence[Rule]]
) -> DataFrame:
    def check_feed(feed: Feed) -> DataFrame:
        violations = constraints.check_rules(raw[feed], get_rules(feed))
        return violations.select("row_id", "column_name", "problem", "cell")

    return union_feeds(raw, check_feed)


def find_missing_values(raw: RawLayer) -> DataFrame:
    """Return violations of the declared schema's not-null constraints."""
    return _find_rule_violations(raw, declared.not_null_rules).select(
        "feed", "row_id", "column_name"
    )


def find_negative_values(raw: RawLayer) -> DataFrame:
    """Return violations of the declared schema's non-negative constraints."""
    amount = signed_amount(F.col("cell")).alias("signed_amount")
    violations = _find_rule_violations(raw, declared.non_negative_rules)
    return violations.select("feed", "row_id", "column_name", amount)


def find_oversized_values(raw: RawLayer) -> DataFrame:
    """Find values that are 'too_long' or 'out_of_range' for their declared type."""
    return _find_rule_violations(raw, declared.type_bound_rules).drop("cell")


def find_orphaned_children(raw: RawLayer) -> DataFrame:
    """Return silver legs, payments and tickets whose trip key matches no silver trip."""
    children = union_feeds(
        CHILD_FEEDS,
        lambda feed: kept_rows(raw[feed], feed).select("row_id", "trip_key"),
    )
    # Duplicates of a trip share the same key, so there is no need to deduplicate.
    trips = require_trip_key(filter_valid_trips(raw[TRIPS]))
    orphans = constraints.check_foreign_key(
        materialize(children), trips, ["trip_key"], "row_id"
    )
    return orphans.select("feed", "row_id", "trip_key")


def count_violations(raw: RawLayer) -> DataFrame:
    """Count the ``findings`` of each check above, by ``constraint`` and ``feed``."""
    violations = {
        "primary_key": find_trip_key_conflicts(raw[TRIPS]).withColumn(
            "feed", F.lit(TRIPS.name)
        ),
        "unique": find_leg_sequence_conflicts(raw[LEGS]).withColumn(
            "feed", F.lit(LEGS.name)
        ),
        "not_null": find_missing_values(raw),
        "non_negative": find_negative_values(raw),
        "type_bounds": find_oversized_values(raw),
        "foreign_key": find_orphaned_children(raw),
    }
    by_constraint = union_labelled("constraint", violations).groupBy(
        "constraint", "feed"
    )
    return by_constraint.agg(F.count("*").alias("findings"))


def agency_code_conflicts(trips: DataFrame) -> DataFrame:
    """Sum the cost of silver trips whose agency name is not the most common one for their code.

    Rankings group by name, so this cost is attributed to the wrong agency if the code is correct.
    Names are normalized, and a code's ``usual_name`` is the one with the most trips.
    """
    name_totals = (
        drop_null_rows(trips, ["agency_code"])
        .groupBy("agency_code", "agency_name")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("cost"))
        .groupBy("agency_code", fold("agency_name").alias("stated_name"))
        .agg(F.sum("trips").alias("trip_count"), money_sum("cost").alias("total_cost"))
    )
    frequency_window = Window.partitionBy("agency_code").orderBy(
        ranking_order("trip_count", "stated_name")
    )
    usual_name = F.first("stated_name").over(frequency_window).alias("usual_name")
    comparison = name_totals.select(
        "agency_code", usual_name, "stated_name", "trip_count", "total_cost"
    )
    return comparison.filter("stated_name != usual_name")


def drop_reason(feed: Feed) -> Column:
    """Return the reason a raw row fails silver's row-level validation, or null if it passes."""
    reason = F.when(F.isnull("trip_id"), "missing_id")
    if feed is TRIPS:
        return reason.when(F.isnull("agency_name"), "missing_agency")
    if feed is PAYMENTS:
        reason = reason.when(F.isnull("amount"), "missing_amount")
    return reason.when(F.isnull(trip_key()), "bad_id")


def find_rejected_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rows excluded from silver, with a ``drop_reason``.

    For a duplicate trip, ``kept_row_id`` identifies the row that silver keeps instead.
    """
    rejection_columns = {
        "drop_reason": drop_reason(feed),
        "kept_row_id": F.lit(None).cast("bigint"),
    }
    invalid_rows = raw.withColumns(rejection_columns).filter(F.isnotnull("drop_reason"))
    if feed is not TRIPS:
        return invalid_rows

    valid_trips = filter_valid_trips(raw)
    duplicate_ids = (
        valid_trips.groupBy("trip_id")
        .agg(F.min("row_id").alias("kept_row_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined = salted_join(valid_trips, duplicate_ids, ["trip_id"], spread_by="row_id")
    duplicates = joined.filter("row_id > kept_row_id").withColumn(
        "drop_reason", F.lit("duplicate")
    )
    return union_all([invalid_rows, duplicates])


def quarantine_rejected_rows(warehouse: Warehouse, raw: RawLayer) -> DataFrame:
    """Write each feed's rejected rows to ``rejected_<feed>`` and list the rows written."""
    tables = {feed: f"rejected_{feed.name}" for feed in raw}
    warehouse.replace_all(
        {table: find_rejected_rows(raw[feed], feed) for feed, table in tables.items()}
    )
    output_columns = ["row_id", "drop_reason", "kept_row_id"]
    return union_feeds(
        raw, lambda feed: warehouse.read(tables[feed]).select(output_columns)
    )


def coercion_audit(raw: RawLayer) -> DataFrame:
    """Count silver dates and amounts by parse outcome: 'ok', 'missing', 'unreadable' or 'negative'.

    Values are aggregated first, so each distinct string is parsed once.
    """
    value_counts = union_feeds(
        _COERCED_COLUMNS,
        lambda feed: count_column_values(
            kept_rows(raw[feed], feed), _COERCED_COLUMNS[feed]
        ),
    )
    raw_value = F.col("cell")
    is_date = F.col("column_name").isin(*TRIP_DATES)
    outcome = (
        F.when(F.isnull(raw_value), "missing")
        .when(
            is_date,
            F.when(F.isnull(day_first_date(raw_value)), "unreadable").otherwise("ok"),
        )
        .when(F.isnull("value"), "unreadable")
        .when(F.col("value") < 0, "negative")
        .otherwise("ok")
    )
    return (
        value_counts.withColumn("value", signed_amount(raw_value))
        .groupBy("feed", "column_name", outcome.alias("outcome"))
        .agg(F.sum("cells").alias("cell_count"), F.min(raw_value).alias("example"))
    )


def raw_column_profile(raw: RawLayer) -> DataFrame:
    """Run ``profile_columns`` on the string columns of every raw table."""
    return union_feeds(raw, lambda feed: profile_columns(raw[feed], feed.cells))
