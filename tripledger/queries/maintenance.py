"""Entry points for incremental updates and table maintenance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.columns import union_labelled
from tripledger.operators.tallies import tally
from tripledger.plans import gold, maintenance
from tripledger.plans.incremental import BATCH_COLUMN, GOLD_HISTORY, apply_batch
from tripledger.plans.silver import clean_trips
from tripledger.queries.support import CUTOFF, YEAR, loaded_before, stored
from tripledger.runtime import materialize
from tripledger.schema import LEGS, PAYMENTS, TRIPS
from tripledger.sources.dataset import read_raw, read_raw_layer
from tripledger.sources.silver_store import SilverTable
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.runner import replay_as_stream
from tripledger.streaming.silver import follow_trips


def _rebuild_silver_trips(warehouse: Warehouse, raw_trips: DataFrame) -> None:
    SilverTable(warehouse, TRIPS).rebuild(clean_trips(raw_trips, keep=["row_id"]))


def merge_new_trips(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Write the trips loaded before ``cutoff``, then run an insert-only merge of the rest."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw(spark, data_dir, TRIPS)
    is_base = loaded_before(cutoff)
    maintenance.merge_new_trips(warehouse, raw.filter(is_base), "base")
    maintenance.merge_new_trips(warehouse, raw.filter(~is_base), "increment")
    columns = ["agency_name", "start_date", "duration_days", "total_amount"]
    return warehouse.stored(TRIPS.silver_table).select(
        "trip_id", "row_id", "source_batch", *columns
    )


def upsert_latest_trips(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Write the latest version of each trip loaded before ``cutoff``, then upsert the rest."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw(spark, data_dir, TRIPS)
    is_base = loaded_before(cutoff)
    maintenance.upsert_latest_trips(warehouse, raw.filter(is_base), "base")
    maintenance.upsert_latest_trips(warehouse, raw.filter(~is_base))
    change_kind = F.expr(
        "if(source_batch = 'base', 'kept', change_kind) AS change_kind"
    )
    trips = warehouse.stored(TRIPS.silver_table)
    return trips.select("trip_id", "row_id", *maintenance.TRACKED_COLUMNS, change_kind)


def maintain_silver_trips(
    spark: SparkSession, data_dir: str, year: int = YEAR, cutoff: date = CUTOFF
) -> DataFrame:
    """Apply every maintenance operation to silver trips, ranking agencies by cost after each."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw(spark, data_dir, TRIPS)
    is_base = loaded_before(date(year, 1, 1))
    is_late = ~loaded_before(cutoff)
    operations = {
        "refresh": lambda: _rebuild_silver_trips(warehouse, raw.filter(is_base)),
        "merge": lambda: maintenance.merge_new_trips(
            warehouse, raw.filter(~is_base & ~is_late)
        ),
        "stream": lambda: follow_trips(
            warehouse, replay_as_stream(raw, TRIPS)
        ).awaitTermination(),
        "backfill": lambda: maintenance.backfill_year(warehouse, raw, year),
        "upsert": lambda: maintenance.upsert_latest_trips(
            warehouse, raw.filter(is_late)
        ),
        "rebuild": lambda: _rebuild_silver_trips(warehouse, raw),
    }

    def apply_and_rank(operation: Callable[[], object]) -> DataFrame:
        operation()
        trips = warehouse.read(TRIPS.silver_table)
        ranking = warehouse.replace(gold.TOP_AGENCIES.table, gold.top_agencies(trips))
        ranks = gold.summarize_gold_tables({gold.TOP_AGENCIES: ranking}).select(
            "subject", "rank_no"
        )
        return materialize(
            tally(trips, "agency_name", "total_amount").join(ranks, "subject", "left")
        )

    costs_by_stage = union_labelled(
        "stage",
        {stage: apply_and_rank(operation) for stage, operation in operations.items()},
    )
    return costs_by_stage.toDF(
        "stage", "agency_name", "trip_count", "total_cost", "gold_rank"
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each trip across deliveries."""
    return stored(
        "trip_history", maintenance.build_trip_history(read_raw(spark, data_dir, TRIPS))
    )


def incremental_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(YEAR, 1, 1), CUTOFF),
) -> DataFrame:
    """Apply the raw rows in batches split at ``cutoffs`` and return the gold results after each."""
    warehouse = Warehouse.scratch(spark)
    raw_dfs = [read_raw(spark, data_dir, feed) for feed in (TRIPS, LEGS, PAYMENTS)]
    cutoff_filters = [F.lit(False), *map(loaded_before, cutoffs), F.lit(True)]
    for batch_no, (before_start, before_end) in enumerate(
        pairwise(cutoff_filters), start=1
    ):
        apply_batch(
            warehouse,
            batch_no,
            *(df.filter(before_end & ~before_start) for df in raw_dfs),
        )
    return warehouse.read(GOLD_HISTORY).select(
        F.col(BATCH_COLUMN).cast("int"), "gold_table", "rank_no", "subject", "figure"
    )


def backfill_trip_year(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Write trips by year, backfill ``year`` with corrected amounts and return yearly totals."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw(spark, data_dir, TRIPS)
    _rebuild_silver_trips(warehouse, raw)
    maintenance.backfill_year(warehouse, raw, year)
    trips = warehouse.read(TRIPS.silver_table).withColumn(
        "start_year", F.year("start_date")
    )
    yearly_totals = tally(trips, "start_year", "total_amount")
    return yearly_totals.toDF("start_year", "trip_count", "total_cost")


def remove_reloaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables without duplicates from reruns and return row counts per load."""
    return maintenance.repair_raw_layer(
        Warehouse.scratch(spark), read_raw_layer(spark, data_dir)
    )
