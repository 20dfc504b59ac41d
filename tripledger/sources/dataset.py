"""Readers for a dataset directory containing the raw tables and delivery archive as Parquet."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripledger.runtime import run_concurrently, scratch_path
from tripledger.schema import FEEDS, Feed
from tripledger.sources.landing import unpack_archive
from tripledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARCHIVE_TABLE = "export_files"
_ARCHIVE_COLUMNS = (
    "file_id bigint, delivery_id bigint, file_name string, file_bytes binary"
)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return spark.read.schema(feed.raw_schema).parquet(
        table_path(data_dir, feed.raw_table)
    )


def read_raw_layer(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_raw(spark, data_dir, feed) for feed in FEEDS}


def register_raw_tables(warehouse: Warehouse, data_dir: str, *feeds: Feed) -> None:
    """Register the raw tables of ``feeds`` as external tables, skipping any that are missing."""

    def register_table(feed: Feed) -> None:
        try:
            warehouse.attach(feed.raw_table, table_path(data_dir, feed.raw_table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("%s has no %s", data_dir, feed.raw_table)

    run_concurrently(warehouse.spark, register_table, feeds)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery archive: one row per file, with its binary content."""
    return spark.read.schema(_ARCHIVE_COLUMNS).parquet(
        table_path(data_dir, ARCHIVE_TABLE)
    )


def land_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived deliveries into a new landing directory and return its path."""
    landing_dir = scratch_path(spark, "landing")
    unpack_archive(read_archive(spark, data_dir), landing_dir)
    return landing_dir
