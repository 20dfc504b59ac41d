"""Tests that per-batch cost does not grow with the number of previous batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import create_df, create_raw_df, collect_sorted_rows
from tripledger.plans.incremental import BatchState
from tripledger.plans.maintenance import merge_new_trips
from tripledger.schema import TRIPS
from tripledger.sources.growing import MAX_PARTS, build_key_range_filter, parts_to_merge


def test_key_range_filter_covers_all_keys_and_stays_selective_with_outliers(spark):
    keys = [
        None,
        -(2**63),
        7,
        *range(5_000, 6_000),
        *(3**n for n in range(9, 39)),
        2**63 - 1,
    ]
    range_filter = build_key_range_filter(
        create_df(spark, "key long", zip(keys)), "key"
    )
    assert create_df(spark, "key long", zip(keys)).filter(range_filter).count() == len(
        keys
    )
    range_filter = build_key_range_filter(
        create_df(spark, "key long", zip([*keys[:1_003], keys[-1]])), "key"
    )
    assert spark.range(5_000).toDF("key").filter(range_filter).count() == 1
    assert spark.range(9).filter(build_key_range_filter(spark.range(0), "id")).isEmpty()


def test_compaction_bounds_partition_count_and_write_amplification():
    partition_sizes, rewritten_size = {}, 0
    for batch_no in range(1_000):
        if merged_parts := parts_to_merge(partition_sizes):
            partition_sizes[merged_parts[-1]] = sum(
                map(partition_sizes.pop, merged_parts)
            )
            rewritten_size += partition_sizes[merged_parts[-1]]
        partition_sizes[batch_no] = 1
        assert len(partition_sizes) <= MAX_PARTS
    assert sum(partition_sizes.values()) == 1_000 and rewritten_size < 20 * 1_000


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_batches_of_new_keys_scan_no_history_and_keep_partition_count_bounded(
    spark, warehouse
):
    for batch_no in range(20):
        state = BatchState(warehouse, "job", batch_no)
        batch_df = spark.range(100 * batch_no, 100 * batch_no + 100, numPartitions=1)
        assert count_scanned_rows(state.earlier("seen", batch_df, batch_df, "id")) == 0
        state.log("seen", batch_df, "id")
        assert len(warehouse.partitions("job_seen")) <= MAX_PARTS
    assert collect_sorted_rows(warehouse.read("job_seen"), "id") == list(
        zip(range(2_000))
    )


def test_state_is_retained_only_for_last_two_batches(spark, warehouse):
    for batch_no in (1, 2, 5, 5):
        state = BatchState(warehouse, "job", batch_no)
        batch_df = spark.range(1, 2)
        total_df = state.carry(
            "total",
            state.previous("total", batch_df)
            .union(batch_df)
            .agg(F.sum("id").alias("id")),
        )
    assert collect_sorted_rows(total_df) == [(3,)]
    assert warehouse.partitions("job_total") == {2, 5}


def test_merge_compacts_small_silver_table_partitions(spark, warehouse):
    for trip_id in range(MAX_PARTS + 1):
        merge_new_trips(
            warehouse,
            create_raw_df(spark, TRIPS, "trip_id agency_name", (str(trip_id), "A")),
        )
    assert len(warehouse.partitions(TRIPS.silver_table)) <= MAX_PARTS
    silver_df = warehouse.read(TRIPS.silver_table)
    assert collect_sorted_rows(silver_df, "trip_key") == list(zip(range(MAX_PARTS + 1)))
