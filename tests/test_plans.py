"""Test the physical plan properties that the core jobs depend on at scale."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.builders import before_each_write, get_executed_plan, create_raw_df
from tripledger.operators.joins import (
    BucketedJoinSide,
    salted_join,
    filter_by_batch_keys,
)
from tripledger.plans import declared, fares, gold, matching, network
from tripledger.queries.support import read_silver
from tripledger.schema import CHILD_FEEDS, LEGS, TRIP_AMOUNTS, TRIPS
from tripledger.sources.dataset import read_raw
from tripledger.streaming.runner import replay_as_stream, replay_in_order


@pytest.fixture(autouse=True)
def large_tables(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.maxMetadataStringLength", 10_000)


@pytest.mark.parametrize("feed", CHILD_FEEDS, ids=lambda feed: feed.name)
def test_child_feeds_are_cleaned_without_shuffle(spark, sample_data, feed):
    assert "Exchange" not in get_executed_plan(read_silver(spark, sample_data, feed))


def test_trips_are_partially_deduplicated_before_single_shuffle(spark, sample_data):
    _, pre_shuffle_plan = get_executed_plan(
        read_silver(spark, sample_data, TRIPS)
    ).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert (
        "PushedFilters: [IsNotNull(trip_id), IsNotNull(agency_name)]"
        in pre_shuffle_plan
    )


def test_ranking_prunes_columns_and_avoids_global_sort(spark, sample_data):
    plan = get_executed_plan(gold.top_agencies(read_silver(spark, sample_data, TRIPS)))
    scanned_columns = re.findall(r"(\w+):", plan.split("ReadSchema: ")[1])
    assert scanned_columns == ["row_id", "trip_id", "agency_name", *TRIP_AMOUNTS]
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_small_batch_does_not_shuffle_history(spark, sample_data, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", 2**20)
    history = spark.range(10**12).selectExpr("string(id) AS trip_id")
    plan = get_executed_plan(
        filter_by_batch_keys(history, read_raw(spark, sample_data, TRIPS), "trip_id")
    )
    assert "Exchange" not in plan.split("Range")[0]


def test_legs_are_aggregated_and_key_is_parsed_once_before_join(spark, sample_data):
    trips, legs = (read_silver(spark, sample_data, feed) for feed in (TRIPS, LEGS))
    legs_plan = (
        get_executed_plan(gold.top_destinations(trips, legs))
        .split("Join")[1]
        .split("FileScan")[0]
    )
    assert "partial_count" in legs_plan
    assert sum("RLIKE" in node for node in legs_plan.splitlines()) == 1


def test_declared_table_evaluates_input_values_once(spark):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or value)
    legs = create_raw_df(spark, LEGS, "trip_id", *[["1"]] * 30).withColumn(
        "trip_id", counting_udf("trip_id")
    )
    assert (
        len(declared.build_declared_children(legs, LEGS).collect())
        == call_count.value
        == 30
    )


def get_max_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def record_results(function, results):
    return (
        lambda *args, **kwargs: results.append(function(*args, **kwargs)) or results[-1]
    )


def test_lead_time_join_distributes_hot_key_across_tasks(spark, settings):
    settings("spark.sql.adaptive.enabled", False)
    date_expr = "date_add(DATE '2025-01-01', int(id % 200))"
    trips = spark.range(40).selectExpr(
        "7L AS trip_key", "'SIM' AS urgent", f"{date_expr} AS start_date"
    )
    issue_date_expr = f"date_format({date_expr}, 'dd/MM/yyyy') AS issue_date"
    tickets = spark.range(9_000).selectExpr(
        "7L AS trip_key", "1.00 AS fare", issue_date_expr
    )
    joins = []
    with patch.object(fares, "salted_join", record_results(salted_join, joins)):
        bands = fares.ticket_lead_time(trips, tickets)
    assert sum(band.ticket_count for band in bands.collect()) == 40 * 9_000
    assert get_max_task_share(joins[0]) < 0.3


def test_city_hub_rank_avoids_route_shuffle_and_hub_skew(spark, settings):
    settings("spark.sql.adaptive.enabled", False)
    legs = spark.range(9_000).selectExpr("'hub' AS origin", "string(id) AS destination")
    joins = []
    with patch.object(
        BucketedJoinSide, "join", record_results(BucketedJoinSide.join, joins)
    ):
        network.city_hub_rank(legs, iterations=1)
    assert "Exchange" not in get_executed_plan(joins[0]).split("FileScan")[0]
    assert get_max_task_share(joins[0]) < 0.3


def test_scratch_files_exclude_tax_ids_and_their_unsalted_hashes(spark):
    tax_id, written = "***.123.456-**", []  # Synthetic tax ID.
    trips = create_raw_df(
        spark, TRIPS, "traveler_name traveler_tax_id", ("ANA", tax_id), ("ANNA", tax_id)
    )
    with before_each_write(lambda df: written.append(str(df.collect()))):
        assert {
            row.person_id for row in matching.traveler_identities(trips).collect()
        } == {1}
        replay_as_stream(trips, TRIPS)
        list(replay_in_order({TRIPS: trips}))
    for sensitive_value in (tax_id, hashlib.sha256(tax_id.encode()).hexdigest()):
        assert sensitive_value not in "".join(written)
