"""Entry points for warehouse setup and delivery ingestion."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.plans import declared, deliveries, layers, raw_care
from tripledger.plans.extract import LoadOptions, extract, file_outcomes, load_files
from tripledger.plans.full_run import run_full_pipeline
from tripledger.plans.silver import control_totals, refresh_silver
from tripledger.queries.support import YEAR, stored
from tripledger.schema import CHILD_FEEDS, DECLARED_HEADERS, FEEDS, TRIPS, Feed
from tripledger.sources.dataset import land_deliveries, read_raw_layer
from tripledger.sources.landing import list_files, extract_partition_number
from tripledger.sources.warehouse import Warehouse

_DECLARED_COLUMNS = (
    "trip_key leg_sequence origin_date origin_country origin_state origin destination_date "
    "destination_country destination_state destination transport_mode per_diem_count "
    "proposal_number paying_agency paying_unit payment_type amount fare service_fee issue_date"
).split()


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the eight tables, import the raw rows, rerun setup and return the table inventory."""
    warehouse = Warehouse.scratch(spark)
    layers.create_layers(warehouse, reset=True)
    layers.import_raw(warehouse, read_raw_layer(spark, data_dir))
    layers.create_layers(warehouse)
    return layers.table_inventory(warehouse)


def extract_raw_layer(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Ingest all deliveries into empty raw tables and report results by delivery and feed."""
    return extract(Warehouse.scratch(spark), land_deliveries(spark, data_dir), year)


def exports_to_gold(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Run the raw-to-gold pipeline on the deliveries and return the seven gold results."""
    return run_full_pipeline(
        Warehouse.scratch(spark), land_deliveries(spark, data_dir), year
    )


def strict_export_load(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Ingest deliveries, reject files with extra fields in any record, and report every file."""
    warehouse = Warehouse.scratch(spark)
    paths = list_files(spark, land_deliveries(spark, data_dir))
    load_files(warehouse, paths, year, LoadOptions(strict=True))
    return file_outcomes(warehouse).select(
        "file_id",
        "feed",
        "status",
        "rows_loaded",
        "bad_record_no",
        "record_cells",
        "header_cells",
    )


def exports_to_declared(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Load deliveries into the wide legs, payments and tickets tables and return their union."""
    warehouse = Warehouse.scratch(spark)
    paths = list_files(spark, land_deliveries(spark, data_dir))
    load_files(warehouse, paths, year, LoadOptions(more_headers=DECLARED_HEADERS))
    declared.refresh_declared(warehouse)

    def read_declared_table(feed: Feed) -> DataFrame:
        df = warehouse.read(feed.declared_table)
        return df.withColumnRenamed(declared.SURROGATE_KEYS[feed], "surrogate_id")

    lineage_columns = [extract_partition_number("source_file", "file_id"), "record_no"]
    declared_df = layers.union_feeds(CHILD_FEEDS, read_declared_table)
    return declared_df.select(
        "feed", "surrogate_id", *lineage_columns, *_DECLARED_COLUMNS
    )


def append_deliveries_and_refresh(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Append deliveries to the existing raw data, rebuild silver and return control totals."""
    warehouse = Warehouse.scratch(spark)
    layers.import_raw(warehouse, read_raw_layer(spark, data_dir))
    load_files(warehouse, list_files(spark, land_deliveries(spark, data_dir)), year)
    refresh_silver(warehouse)

    def count_rows_by_source(feed: Feed) -> DataFrame:
        return warehouse.read(feed.raw_table).agg(
            F.count_if(F.isnull("record_no")).alias("rows_before"),
            F.count("record_no").alias("rows_appended"),
        )

    silver_totals = control_totals(warehouse).select(
        "feed", "silver_rows", "amount_sum"
    )
    return layers.union_feeds(FEEDS, count_rows_by_source).join(silver_totals, "feed")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return row counts, running totals and timestamps by feed and load."""
    return stored("ingest_audit", layers.ingest_audit(read_raw_layer(spark, data_dir)))


def incomplete_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads with too few legs, payments or tickets for their trip count."""
    return raw_care.find_incomplete_loads(read_raw_layer(spark, data_dir))


def withdraw_loads(
    spark: SparkSession, data_dir: str, load_ids: Collection[int] = (10, 18)
) -> DataFrame:
    """Build the raw and silver tables, roll back ``load_ids`` and report the impact per feed."""
    warehouse = Warehouse.scratch(spark)
    layers.import_raw(warehouse, read_raw_layer(spark, data_dir))
    refresh_silver(warehouse)
    return raw_care.roll_back_loads(warehouse, load_ids)


def compact_raw_layer(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Ingest deliveries, compact raw files, resume ingestion and return row and file statistics."""
    warehouse = Warehouse.scratch(spark)
    paths = list_files(spark, land_deliveries(spark, data_dir))
    load_files(warehouse, paths, year)
    files_before = {
        feed: len(warehouse.read(feed.raw_table).inputFiles()) for feed in FEEDS
    }
    raw_care.compact_raw_layer(warehouse)
    load_files(warehouse, paths, year)

    def compute_table_stats(feed: Feed) -> DataFrame:
        raw_df = warehouse.read(feed.raw_table)
        storage_stats = {
            "files_before": files_before[feed],
            "files_after": len(raw_df.inputFiles()),
            "bytes_after": sum(warehouse.partition_bytes(feed.raw_table).values()),
        }
        return raw_df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("source_files"),
            F.count_if("malformed").alias("malformed_rows"),
            *(
                F.lit(value).cast("bigint").alias(name)
                for name, value in storage_stats.items()
            ),
        )

    return layers.union_feeds(FEEDS, compute_table_stats)


def csv_scan_trips(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Read all records of the delivered trip files as string columns, mapped by header name."""
    return deliveries.read_feed(spark, land_deliveries(spark, data_dir), year, TRIPS)


def export_header_drift(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Report schema drift: columns added, removed or reordered between a feed's files."""
    return deliveries.header_drift(spark, land_deliveries(spark, data_dir), year)


def export_null_tokens(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Count the source values parsed as null, by feed, header and token."""
    return deliveries.null_token_counts(spark, land_deliveries(spark, data_dir), year)


def export_ticket_fares(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each delivered ticket's fare, read from the primary or fallback header."""
    return deliveries.ticket_fares(spark, land_deliveries(spark, data_dir), year)
