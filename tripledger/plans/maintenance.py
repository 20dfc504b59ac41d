"""Table maintenance without a full refresh: merges, upserts, backfills and repairs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.columns import union_all
from tripledger.operators.joins import with_group_minimum
from tripledger.operators.ordered import build_version_history
from tripledger.operators.ranking import dedup_first
from tripledger.plans.layers import union_feeds
from tripledger.plans.silver import clean_trips, cast_trip_rows, filter_valid_trips
from tripledger.runtime import run_concurrently
from tripledger.schema import TRIPS, Feed
from tripledger.sources.silver_store import ReplacePolicy, SilverTable
from tripledger.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("status", "agency_name", "start_date", "end_date", "total_amount")


def merge_new_trips(
    warehouse: Warehouse, raw_batch: DataFrame, label: str = "merge"
) -> None:
    """Insert new trips from ``raw_batch`` into silver, with ``label`` as ``source_batch``.

    Existing trips are never updated, and reads are pruned to the batch's key ranges.
    """
    SilverTable(warehouse, TRIPS).merge(clean_trips(raw_batch, keep=["row_id"]), label)


def upsert_latest_trips(
    warehouse: Warehouse, raw_batch: DataFrame, label: str = "upsert"
) -> None:
    """Upsert ``raw_batch`` into silver, keeping each trip's latest record, stored or incoming.

    Inserted and updated trips get ``label`` as ``source_batch``, and only their segments are
    rewritten. The upsert is idempotent.
    """
    latest_trips = dedup_first(
        filter_valid_trips(raw_batch), ["trip_id"], [F.desc("row_id")]
    )
    SilverTable(warehouse, TRIPS).merge(
        cast_trip_rows(latest_trips, ["row_id"]), label, ReplacePolicy.IF_LATER
    )


def build_trip_history(raw_trips: DataFrame) -> DataFrame:
    """Build the ordered version history of each trip's status, agency, dates and cost."""
    typed_trips = cast_trip_rows(
        filter_valid_trips(raw_trips), keep=["row_id", "loaded_at"]
    )
    return build_version_history(
        typed_trips, "trip_id", "row_id", TRACKED_COLUMNS, "loaded_at"
    )


def backfill_year(warehouse: Warehouse, raw_trips: DataFrame, year: int) -> None:
    """Rebuild the silver trips that start in ``year``, parsing ``1.234,56`` as 1234.56.

    Trips are deduplicated to their first record before filtering by year, so no trip changes year.
    """
    trips = clean_trips(raw_trips, keep=["row_id"], thousands=".")
    SilverTable(warehouse, TRIPS).rebuild_year(
        trips.filter(F.year("start_date") == year), year
    )


def drop_reloaded_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows whose source values duplicate a row from an earlier load.

    Duplicates within the first load that contains them are retained, as they may be legitimate.
    A single shuffle co-locates identical rows, and their values are compared exactly.
    """
    df = with_group_minimum(
        raw_df, "_first_load", F.col("load_id"), feed.cells, spread_by="row_id"
    )
    is_reloaded = F.col("load_id") > F.col("_first_load")
    return df.filter(~is_reloaded.eqNullSafe(True)).drop("_first_load")


def repair_raw_layer(
    warehouse: Warehouse, raw_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Write ``drop_reloaded_rows`` output to ``repaired_<feed>`` and return row counts per load."""

    def repair_feed(feed: Feed) -> DataFrame:
        repaired_df = warehouse.replace(
            f"repaired_{feed.name}", drop_reloaded_rows(raw_by_feed[feed], feed)
        )
        before_df = raw_by_feed[feed].select("load_id", F.lit(1).alias("before"))
        return union_all(
            [before_df, repaired_df.select("load_id", F.lit(1).alias("after"))]
        )

    markers_by_feed = dict(
        zip(raw_by_feed, run_concurrently(warehouse.spark, repair_feed, raw_by_feed))
    )
    return (
        union_feeds(markers_by_feed, markers_by_feed.get)
        .groupBy("feed", "load_id")
        .agg(
            F.count("before").alias("row_count"),
            (F.count("before") - F.count("after")).alias("reloaded_rows"),
            F.count("after").alias("kept_rows"),
        )
    )
