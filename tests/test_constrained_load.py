"""Tests for the constrained load and the operators that let it move each full row only once."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

from pyspark.sql import functions as F

from tests.builders import (
    before_each_write,
    create_df,
    get_executed_plan,
    create_raw_df,
    collect_sorted_rows,
)
from tripledger.operators import ordered
from tripledger.operators.joins import with_group_minimum
from tripledger.plans.declared import load_with_constraints
from tripledger.schema import LEGS, PAYMENTS, TICKETS, TRIPS


def test_cells_are_written_only_to_their_final_table(spark, warehouse):
    trips = [("7", None, "cell0"), ("7", "A", "cell1"), ("7", "B", "cell2")]
    legs = [
        ("7", "1", "cell3" + "x" * 80),
        ("07", "1", "cell4"),
        ("7", "01", "cell5"),
        ("8", "1", "cell6"),
        ("8", "1", "cell7"),
        ("7", None, "cell8"),
        ("7", None, "cell9"),
    ]
    raw_layer = {
        TRIPS: create_raw_df(spark, TRIPS, "trip_id agency_name reason", *trips),
        LEGS: create_raw_df(spark, LEGS, "trip_id leg_sequence origin", *legs),
        PAYMENTS: create_raw_df(
            spark, PAYMENTS, "trip_id payment_type", ("x", "PASSAGEM")
        ),
        TICKETS: create_raw_df(spark, TICKETS, "trip_id", ["7"], ["7"]),
    }
    captured_writes = []
    with before_each_write(lambda df: captured_writes.append(str(df.collect()))):
        counts_df = load_with_constraints(warehouse, raw_layer)

    assert ["".join(captured_writes).count(f"cell{i}") for i in range(10)] == [1] * 10
    stored_rows = collect_sorted_rows(
        warehouse.read("constrained_legs"), "leg_id", "origin"
    )
    assert stored_rows == [(1, "cell4"), (2, "cell8"), (3, "cell9")]
    assert collect_sorted_rows(counts_df) == [
        ("legs", 1, "accepted", 3),
        ("legs", 1, "duplicate_key", 1),
        ("legs", 1, "foreign_key", 2),
        ("legs", 1, "type_bounds", 1),
        ("payments", 1, "foreign_key", 1),
        ("tickets", 1, "accepted", 2),
        ("trips", 1, "accepted", 1),
        ("trips", 1, "duplicate_key", 1),
        ("trips", 1, "not_null", 1),
    ]


def test_join_and_surrogate_key_assignment_share_one_shuffle(spark):
    notes_df = create_df(
        spark, "id bigint, note string", [(0, "a"), (6, "b"), (7, "without a row")]
    )
    joined_df = ordered.join_in_range_buckets(spark.range(0, 15, 3), notes_df, "id")
    with patch.object(ordered, "pinned", wraps=ordered.pinned) as pinned_spy:
        keyed_df = ordered.with_surrogate_key(
            joined_df, "key", "id", only=F.isnull("note")
        )
    assert keyed_df.columns == ["key", "id", "note"]
    expected = [
        (0, None, "a"),
        (3, 1, None),
        (6, None, "b"),
        (9, 2, None),
        (12, 3, None),
    ]
    assert collect_sorted_rows(keyed_df, "id", "key", "note") == expected
    assert (
        get_executed_plan(pinned_spy.call_args.args[0].select("*")).count("Exchange")
        == 1
    )


def test_group_minimum_is_correct_for_hot_key_spread_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", False)
    key_expr = "CASE WHEN id < 4000 THEN 'hot' WHEN id >= 8000 THEN string(id DIV 2) END AS key"
    skewed_df = spark.range(9_000).selectExpr("id", key_expr)
    result_df = with_group_minimum(
        skewed_df, "least", F.col("id"), ["key"], spread_by="id"
    )
    expected = [(n, n - n % (4_000 if n < 8_000 else 2)) for n in range(9_000)]
    assert collect_sorted_rows(result_df, "id", "least") == expected
    partition_sizes = Counter(
        row[0] for row in result_df.select(F.spark_partition_id(), "*").collect()
    )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()
