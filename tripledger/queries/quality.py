"""Entry points for the data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.plans import quality
from tripledger.plans.declared import load_with_constraints
from tripledger.queries.support import read_silver
from tripledger.schema import LEGS, TRIPS
from tripledger.sources.dataset import read_raw, read_raw_layer
from tripledger.sources.warehouse import Warehouse


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trip rows with a null or duplicate primary key."""
    return quality.find_trip_key_conflicts(read_raw(spark, data_dir, TRIPS))


def check_unique_leg_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legs with a duplicate sequence number within their trip."""
    return quality.find_leg_sequence_conflicts(read_raw(spark, data_dir, LEGS))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NOT NULL constraint violations in the raw layer."""
    return quality.find_missing_values(read_raw_layer(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that violate a non-negative constraint."""
    return quality.find_negative_values(read_raw_layer(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned legs, payments and tickets that have no matching trip."""
    return quality.find_orphaned_children(read_raw_layer(spark, data_dir))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that exceed the length or range of their declared type."""
    return quality.find_oversized_values(read_raw_layer(spark, data_dir))


def agency_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and costs whose agency name conflicts with their agency code."""
    return quality.agency_code_conflicts(read_silver(spark, data_dir, TRIPS))


def constrained_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the declared model with all constraints enforced and count outcomes per load."""
    return load_with_constraints(
        Warehouse.scratch(spark), read_raw_layer(spark, data_dir)
    )


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw rows rejected from silver, with the rejection reason."""
    warehouse = Warehouse.scratch(spark)
    return quality.quarantine_rejected_rows(warehouse, read_raw_layer(spark, data_dir))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dates and amounts coerced to null or zero during cleaning, by reason."""
    return quality.coercion_audit(read_raw_layer(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column: null count, distinct count, maximum length and mode."""
    return quality.raw_column_profile(read_raw_layer(spark, data_dir))
