"""Shared helpers for the query entry points."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.plans.silver import CLEANERS
from tripledger.schema import Feed
from tripledger.sources.dataset import read_raw
from tripledger.sources.jdbc import Database
from tripledger.sources.warehouse import Warehouse

# Default date for splitting the dataset into two periods, such as a base and an incremental load,
# or a training and a scoring set.
CUTOFF = date(2025, 7, 1)
# Default year of the exports and trips to process.
YEAR = 2025

DATABASE_SETTING = "spark.tripledger.jdbc.url"


def read_silver(
    spark: SparkSession, data_dir: str, feed: Feed, *extra_columns: str
) -> DataFrame:
    """Read and clean a feed's raw rows, returning the silver columns plus raw ``extra_columns``."""
    return CLEANERS[feed](read_raw(spark, data_dir, feed), extra_columns)


def stored(table: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to ``table`` in a new namespace and read it back."""
    return Warehouse.scratch(df.sparkSession).replace(table, df)


def resolve_database(spark: SparkSession, url: str | None = None) -> Database:
    """Return the database at ``url``, defaulting to the ``spark.tripledger.jdbc.url`` setting.

    If neither is set, create an embedded database, which is only accessible in local mode.
    """
    url = url or spark.conf.get(DATABASE_SETTING, None)
    return Database(spark, url) if url else Database.embedded(spark)


def loaded_before(day: date) -> Column:
    return F.col("loaded_at") < F.lit(day.isoformat()).cast("timestamp_ntz")
