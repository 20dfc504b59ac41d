"""Inspect and profile source files without loading them into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.text import NULL_TOKENS
from tripledger.operators.columns import resolve_column
from tripledger.plans.extract import describe_exports, export_paths
from tripledger.plans.layers import union_feeds
from tripledger.plans.silver import clean_tickets
from tripledger.schema import FEEDS, TICKETS, Feed
from tripledger.sources.delimited import CsvScan
from tripledger.sources.landing import list_files


def _scan_exports(
    spark: SparkSession, folder: str, year: int, feeds: Sequence[Feed] = FEEDS
) -> tuple[CsvScan, DataFrame]:
    """Return a scan of the exports for ``feeds``, and the ``feed`` and ``file_id`` per ``path``."""
    paths = export_paths(list_files(spark, folder), year, feeds)
    files = describe_exports(spark, paths, year).select("path", "feed", "file_id")
    return CsvScan(spark, paths), files


def read_feed(
    spark: SparkSession,
    folder: str,
    year: int,
    feed: Feed,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a feed's records as strings, with their file id, record number and malformed flag.

    ``headers`` maps output columns to CSV headers and defaults to the feed's own mapping.
    """
    headers = headers or feed.headers
    scan, files = _scan_exports(spark, folder, year, [feed])
    scan.carry(files.select("path", "file_id"))
    df = scan.rows(feed.file_name(year), headers)
    return df.select("file_id", "record_no", *headers, "malformed")


def header_drift(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Count the files with and without each header per feed, and report its position range."""
    scan, files = _scan_exports(spark, folder, year)
    files = files.join(scan.files, "path")
    position = F.array_position("header", F.col("header_name")).cast("int")
    header_stats = (
        files.withColumn("header_name", F.explode(F.array_distinct("header")))
        .groupBy("feed", "header_name")
        .agg(
            F.count("*").alias("files_with"),
            F.min("file_id").alias("first_file_id"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
        )
    )
    return header_stats.join(files.groupBy("feed").count(), "feed").select(
        "feed",
        "header_name",
        "files_with",
        (F.col("count") - F.col("files_with")).alias("files_without"),
        "first_file_id",
        "min_position",
        "max_position",
    )


def null_token_counts(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Count null tokens by feed, header and token.

    All columns are counted, including those with duplicate headers. A field missing from a short
    record counts as the empty token.
    """
    scan, _ = _scan_exports(spark, folder, year)
    header_names = F.col("header")
    records = union_feeds(
        FEEDS, lambda feed: scan.records(feed.file_name(year), names=header_names)
    )
    return (
        records.select(
            "feed", "cells", F.posexplode("names").alias("place", "header_name")
        )
        .withColumn("token", F.coalesce(F.get("cells", "place"), F.lit("")))
        .filter(F.col("token").isin(*NULL_TOKENS))
        .groupBy("feed", "header_name", "token")
        .agg(F.count("*").alias("cell_count"))
    )


def ticket_fares(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Return each ticket's cleaned fare and its source header (primary or fallback)."""
    primary_header = TICKETS.headers["fare"]
    fallback_header = TICKETS.fallback_headers["fare"]
    raw_df = read_feed(
        spark, folder, year, TICKETS, {**TICKETS.headers, "fallback": fallback_header}
    )
    source_header = F.when(F.isnotnull("fare"), primary_header).when(
        F.isnotnull("fallback"), fallback_header
    )
    resolved_df = resolve_column(
        raw_df.withColumn("fare_header", source_header), "fare", ["fallback"]
    )
    tickets = clean_tickets(resolved_df, keep=["file_id", "record_no", "fare_header"])
    return tickets.select("file_id", "record_no", "trip_key", "fare", "fare_header")
