"""The declared model: wide typed tables with keys, length limits and check constraints.

The standard silver tables are narrow and loosely validated. The declared model keeps every column
and defines row-level validation rules, for consumers that enforce constraints.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.parsing import whole_number
from tripledger.operators import constraints
from tripledger.operators.columns import any_null, union_all
from tripledger.operators.conform import parse_date_columns, parse_money_columns
from tripledger.operators.constraints import Rule
from tripledger.operators.joins import find_hot_keys, salted_join, with_group_minimum
from tripledger.operators.ordered import join_in_range_buckets, with_surrogate_key
from tripledger.plans.layers import union_feeds
from tripledger.plans.silver import require_trip_key, trip_key, cast_trip_rows
from tripledger.runtime import materialize, pinned, run_concurrently
from tripledger.schema import (
    CHILD_FEEDS,
    LEGS,
    PAYMENTS,
    TICKETS,
    TRIP_AMOUNTS,
    TRIPS,
    Feed,
)
from tripledger.sources.warehouse import Warehouse

# Maximum lengths of string columns, in code points. Each rule below applies to every table
# that has the column.
MAX_LENGTHS = {
    "urgent": 5,
    "trip_id": 20,
    "proposal_number": 20,
    "agency_code": 20,
    "origin_state": 40,
    "destination_state": 40,
    "status": 50,
    "transport_mode": 50,
    "payment_type": 50,
    "origin_country": 60,
    "destination_country": 60,
    "origin": 80,
    "destination": 80,
    "agency_name": 255,
    "traveler_name": 255,
    "job_title": 255,
    "paying_agency": 255,
    "paying_unit": 255,
    "destinations": 4000,
    "reason": 4000,
}
REQUIRED_COLUMNS = ("trip_id", "agency_name", "payment_type")
AMOUNT_COLUMNS = (*TRIP_AMOUNTS, "per_diem_count", "amount", "fare", "service_fee")
NON_NEGATIVE_COLUMNS = (
    "per_diem_amount",
    "per_diem_count",
    "amount",
    "fare",
    "service_fee",
)
CHILD_DATES = ("origin_date", "destination_date", "issue_date")
SURROGATE_KEYS = {LEGS: "leg_id", PAYMENTS: "payment_id", TICKETS: "ticket_id"}

AMOUNT_LIMIT = 10**8
_NARROW_TYPES = {
    **dict.fromkeys(AMOUNT_COLUMNS, "decimal(10,2)"),
    "total_amount": "decimal(12,2)",
    "duration_days": "int",
}


def _columns_in_feed(
    columns: Sequence[str] | Mapping[str, int], feed: Feed
) -> list[str]:
    return [name for name in feed.cells if name in columns]


def not_null_rules(feed: Feed) -> list[Rule]:
    return [
        constraints.not_null(name) for name in _columns_in_feed(REQUIRED_COLUMNS, feed)
    ]


def type_bound_rules(feed: Feed) -> list[Rule]:
    return [
        *(
            constraints.max_length(name, MAX_LENGTHS[name])
            for name in _columns_in_feed(MAX_LENGTHS, feed)
        ),
        *(
            constraints.magnitude_below(name, AMOUNT_LIMIT)
            for name in _columns_in_feed(AMOUNT_COLUMNS, feed)
        ),
    ]


def non_negative_rules(feed: Feed) -> list[Rule]:
    return [
        constraints.non_negative(name)
        for name in _columns_in_feed(NON_NEGATIVE_COLUMNS, feed)
    ]


def _leg_sequence() -> Column:
    return whole_number(F.col("leg_sequence"), "int")


def cast_child_rows(
    raw_df: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Return typed legs, payments or tickets that have a trip key, including their ``row_id``.

    Unlike in silver, negative amounts are retained and unparseable ones are null rather than 0.
    """
    df = parse_date_columns(
        require_trip_key(raw_df), _columns_in_feed(CHILD_DATES, feed)
    )
    df = parse_money_columns(df, _columns_in_feed(AMOUNT_COLUMNS, feed))
    if feed is LEGS:
        df = df.withColumn("leg_sequence", _leg_sequence())
    return df.select("row_id", "trip_key", *feed.cells, *keep).drop("trip_id")


def build_declared_children(
    raw_df: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``cast_child_rows`` and add a sequential surrogate key in ingestion order."""
    typed_df = cast_child_rows(raw_df, feed, keep)
    return with_surrogate_key(
        typed_df, SURROGATE_KEYS[feed], "row_id", cuts_from=raw_df
    )


def refresh_declared(warehouse: Warehouse) -> None:
    """Rebuild the three declared tables from the raw layer.

    Rows that were extracted from files keep their ``source_file`` and ``record_no``.
    """

    def refresh_feed(feed: Feed) -> None:
        raw_df = warehouse.read(feed.raw_table)
        lineage_cols = [
            name for name in ("source_file", "record_no") if name in raw_df.columns
        ]
        warehouse.replace(
            feed.declared_table, build_declared_children(raw_df, feed, lineage_cols)
        )

    run_concurrently(warehouse.spark, refresh_feed, CHILD_FEEDS)


def load_with_constraints(
    warehouse: Warehouse, raw_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Write the rows that satisfy every constraint, and quarantine the rest with their raw values.

    The tables are ``constrained_<feed>`` and ``constrained_<feed>_quarantine``; none is published
    until all are written. Returns the ``row_count`` per feed, load and ``outcome``, which is
    'accepted' or the first constraint type that the row violates.

    Each feed's full rows are shuffled once, and both of its tables are written from that shuffle.
    """
    is_accepted = F.col("outcome") == "accepted"
    trips = pinned(_validate_trips(raw_by_feed[TRIPS]))
    trip_keys = materialize(
        trips.filter(is_accepted).select(trip_key().alias("trip_key")).distinct()
    )
    child_dfs = run_concurrently(
        warehouse.spark,
        lambda feed: _validate_children(raw_by_feed[feed], feed, trip_keys),
        CHILD_FEEDS,
    )
    validated_by_feed = {TRIPS: trips, **dict(zip(CHILD_FEEDS, child_dfs))}

    tables = {}
    for feed, df in validated_by_feed.items():
        rejected_df = df.filter(~is_accepted).select(*feed.raw_schema.names, "outcome")
        tables[f"constrained_{feed.name}"] = _cast_to_declared_schema(
            df.filter(is_accepted), feed
        )
        tables[f"constrained_{feed.name}_quarantine"] = rejected_df
    warehouse.replace_all(tables)

    def count_feed_outcomes(feed: Feed) -> DataFrame:
        return _outcome_counts(
            raw_by_feed[feed], warehouse.read(f"constrained_{feed.name}_quarantine")
        )

    return union_feeds(validated_by_feed, count_feed_outcomes)


def _outcome_counts(raw_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Count rows per load and outcome. Rows that are not quarantined count as accepted."""
    accepted_outcome = F.lit("accepted").alias("outcome")
    increment = F.lit(1).alias("change")
    deltas = [
        raw_df.select("load_id", accepted_outcome, increment),
        quarantine_df.select("load_id", accepted_outcome, F.lit(-1).alias("change")),
        quarantine_df.select("load_id", "outcome", increment),
    ]
    by_outcome = union_all(deltas).groupBy("load_id", "outcome")
    return by_outcome.agg(F.sum("change").alias("row_count")).filter("row_count > 0")


def _validate_cells(feed: Feed) -> Column:
    """Return the first type of column-level constraint that a row violates, or 'accepted'."""
    rules_by_type = {
        "not_null": not_null_rules(feed),
        "type_bounds": type_bound_rules(feed),
        "negative": non_negative_rules(feed),
    }
    violations = (
        F.when(rule.broken, rule_type)
        for rule_type, rules in rules_by_type.items()
        for rule in rules
    )
    return F.coalesce(*violations, F.lit("accepted"))


def _mark_rejected(df: DataFrame, condition: Column, outcome: str) -> DataFrame:
    """Set ``outcome`` on the currently accepted rows that match ``condition``."""
    current_outcome = F.col("outcome")
    return df.withColumn(
        "outcome",
        F.when((current_outcome == "accepted") & condition, outcome).otherwise(
            current_outcome
        ),
    )


def _with_first_row_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the minimum currently accepted ``row_id`` per key, ignoring keys that contain nulls."""
    candidate_id = F.when(
        (F.col("outcome") == "accepted") & ~any_null(keys), F.col("row_id")
    )
    return with_group_minimum(
        df, "first_row_id", candidate_id, keys, spread_by="row_id"
    )


def _reject_duplicates(df: DataFrame) -> DataFrame:
    return _mark_rejected(df, F.col("row_id") > F.col("first_row_id"), "duplicate_key")


def _validate_trips(raw_df: DataFrame) -> DataFrame:
    df = _with_first_row_id(
        raw_df.withColumn("outcome", _validate_cells(TRIPS)), ["trip_id"]
    )
    return _reject_duplicates(df).select(*TRIPS.raw_schema.names, "outcome")


def _find_rejected_children(
    raw_df: DataFrame, feed: Feed, trip_keys: DataFrame
) -> DataFrame:
    """Return each invalid row's ``row_id`` and ``outcome`` without shuffling payload columns."""
    df = raw_df.withColumns({"outcome": _validate_cells(feed), "trip_key": trip_key()})
    hot_keys = find_hot_keys(df, ["trip_key"])
    if feed is LEGS:
        # Legs with the same key all pass or all fail the foreign key check, so the join can run later.
        sequenced_df = df.withColumn("sequence_no", _leg_sequence())
        df = _with_first_row_id(sequenced_df, ["trip_key", "sequence_no"])
    trip_lookup = trip_keys.withColumn("has_trip", F.lit(True))
    df = salted_join(
        df, trip_lookup, ["trip_key"], "left", spread_by="row_id", hot=hot_keys
    )
    df = _mark_rejected(df, F.isnull("has_trip"), "foreign_key")
    if feed is LEGS:
        df = _reject_duplicates(df)
    return df.filter("outcome != 'accepted'").select("row_id", "outcome")


def _validate_children(
    raw_df: DataFrame, feed: Feed, trip_keys: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to every raw row and a surrogate key to the accepted rows."""
    rejected_df = _find_rejected_children(raw_df, feed, trip_keys)
    df = join_in_range_buckets(
        raw_df.select(*feed.raw_schema.names), rejected_df, "row_id"
    )
    df = df.fillna({"outcome": "accepted"})
    return with_surrogate_key(
        df, SURROGATE_KEYS[feed], "row_id", only=F.col("outcome") == "accepted"
    )


def _cast_to_declared_schema(df: DataFrame, feed: Feed) -> DataFrame:
    if feed is TRIPS:
        typed_df = cast_trip_rows(df)
    else:
        key = SURROGATE_KEYS[feed]
        typed_df = cast_child_rows(df, feed, [key])
        typed_df = typed_df.select(key, *typed_df.drop(key).columns)
    narrow_types = {
        name: dtype for name, dtype in _NARROW_TYPES.items() if name in typed_df.columns
    }
    return typed_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in narrow_types.items()}
    )
