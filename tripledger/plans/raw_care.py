"""Raw layer maintenance: incomplete load detection, load rollback and file compaction."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Mapping
from itertools import dropwhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.plans.gold import build_gold
from tripledger.plans.layers import union_feeds
from tripledger.plans.silver import control_totals, refresh_silver
from tripledger.runtime import materialize, run_concurrently
from tripledger.schema import CHILD_FEEDS, FEEDS, LAST_LOAD_KEY, TRIPS, Feed
from tripledger.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20


def find_incomplete_loads(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Check each load's row count per child feed against the feed's median rows-per-trip ratio.

    A feed is low if it has under 75% of the expected rows. ``finding`` distinguishes a 'missing' or
    'short' feed from an 'all_low' load, such as one that mostly contains redelivered trips.
    """
    count_exprs = (
        F.count_if(F.col("feed") == feed.name).alias(feed.name) for feed in FEEDS
    )
    loaded_rows = union_feeds(FEEDS, lambda feed: raw[feed].select("load_id"))
    load_counts = loaded_rows.groupBy("load_id").agg(*count_exprs)
    feed_counts = load_counts.withColumnRenamed(TRIPS.name, "trip_rows").unpivot(
        ["load_id", "trip_rows"],
        [feed.name for feed in CHILD_FEEDS],
        "feed",
        "row_count",
    )

    feed_window = Window.partitionBy("feed")
    ratio_rank = F.row_number().over(
        feed_window.orderBy(F.try_divide("row_count", "trip_rows").asc_nulls_last())
    )
    median_rank = F.ceil(F.count_if(F.col("trip_rows") > 0).over(feed_window) / 2)
    fraction = F.struct(
        *(
            F.col(name).cast("decimal(18)").alias(name)
            for name in ("row_count", "trip_rows")
        )
    )
    finding = (
        F.when(F.col("trip_rows") == 0, "no_trips")
        .when(~F.col("low"), "ok")
        .when(F.col("row_count") == 0, "missing")
        .when(F.every("low").over(Window.partitionBy("load_id")), "all_low")
        .otherwise("short")
    )
    median_ratio = F.expr("double(usual.row_count) / double(usual.trip_rows)")
    return (
        feed_counts.withColumn("is_median", ratio_rank == median_rank)
        .withColumn(
            "usual", F.max(F.when(F.col("is_median"), fraction)).over(feed_window)
        )
        .withColumn(
            "low",
            F.expr(
                "usual.trip_rows * (4 * row_count) < usual.row_count * (3 * trip_rows)"
            ),
        )
        .select(
            "load_id",
            "feed",
            "row_count",
            "trip_rows",
            median_ratio.alias("usual_ratio"),
            (median_ratio * F.col("trip_rows")).alias("expected_rows"),
            finding.alias("finding"),
        )
    )


def roll_back_loads(
    warehouse: Warehouse,
    load_ids: Collection[int],
    *,
    thousands: str | None = None,
    subtract_refunds: bool = False,
    per_trip: bool = False,
) -> DataFrame:
    """Delete loads from the raw tables, rebuild silver and gold, and report the impact per feed.

    ``replaced_rows`` counts the trips that fall back to another raw row. The files of a rolled-back
    load stay in the load log, so they are not ingested again. Rerun to complete an interrupted
    rollback. Options are passed through to ``refresh_silver`` and ``build_gold``.
    """
    is_rolled_back = F.col("load_id").isin(sorted(load_ids))

    def get_totals(suffix: str) -> DataFrame:
        totals = control_totals(warehouse).select(
            "feed", "raw_rows", "silver_rows", "amount_sum"
        )
        return totals.toDF(
            "feed", f"raw_{suffix}", f"silver_{suffix}", f"amount_{suffix}"
        )

    def delete_loads(feed: Feed) -> None:
        partitions = sorted(warehouse.partitions(feed.raw_table))
        indices = {bisect_left(partitions, load_id) for load_id in load_ids}
        if affected := [
            partition for i, partition in enumerate(partitions) if i in indices
        ]:
            remaining = warehouse.stored(feed.raw_table).filter(
                F.col(LAST_LOAD_KEY).isin(affected) & ~is_rolled_back
            )
            warehouse.put_partitions(
                feed.raw_table, remaining, LAST_LOAD_KEY, clear=affected
            )

    totals_before = materialize(get_totals("before"))
    original_row_ids = warehouse.stored(TRIPS.silver_table).select(
        "trip_id", F.col("row_id").alias("origin")
    )
    run_concurrently(warehouse.spark, delete_loads, FEEDS)
    refresh_silver(warehouse, thousands=thousands, subtract_refunds=subtract_refunds)
    build_gold(warehouse, per_trip=per_trip)

    replaced_trips = (
        warehouse.stored(TRIPS.silver_table)
        .join(original_row_ids, "trip_id")
        .filter("row_id != origin")
    )
    replaced_count = (
        F.when(F.col("feed") == TRIPS.name, replaced_trips.count())
        .otherwise(0)
        .cast("bigint")
    )
    report = totals_before.join(get_totals("after"), "feed").select(
        "feed",
        (F.col("raw_before") - F.col("raw_after")).alias("withdrawn_rows"),
        "silver_before",
        "silver_after",
        replaced_count.alias("replaced_rows"),
        "amount_before",
        "amount_after",
    )
    return materialize(report)


def compact_raw_layer(
    warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact each raw table's small files, across loads, into files of about ``file_bytes``.

    Compaction starts at the oldest partition with small files, so regular runs rewrite only
    recently loaded data. Returns the superseded data files.
    """

    def compact_table(table: str) -> list[str]:
        sizes = warehouse.partition_bytes(table)
        files = warehouse.partition_files(table)
        to_compact = list(
            dropwhile(
                lambda p: 2 * sizes[p] >= file_bytes * len(files[p]), sorted(sizes)
            )
        )
        old_files = [file for partition in to_compact for file in files[partition]]
        target_file_count = max(sum(map(sizes.get, to_compact)) // file_bytes, 1)
        if len(old_files) <= target_file_count:
            return []
        df = (
            warehouse.stored(table)
            .filter(F.col(LAST_LOAD_KEY) >= to_compact[0])
            .coalesce(target_file_count)
        )
        warehouse.put_partition(
            table, df, LAST_LOAD_KEY, to_compact[-1], drop=to_compact
        )
        return old_files

    superseded = run_concurrently(
        warehouse.spark, compact_table, (feed.raw_table for feed in FEEDS)
    )
    return sorted(file for files in superseded for file in files)
