"""Initialize the raw and silver layers, and audit the contents of the raw layer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.operators.columns import select_required_columns, union_labelled
from tripledger.plans.extract import LOAD_LOG
from tripledger.runtime import run_concurrently
from tripledger.schema import FEEDS, LAST_LOAD_KEY, Feed
from tripledger.sources.silver_store import SilverTable
from tripledger.sources.warehouse import Warehouse


def union_feeds(
    feeds: Iterable[Feed], get_feed_df: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Union the rows of several feeds, labelled by a leading ``feed`` column."""
    return union_labelled("feed", {feed.name: get_feed_df(feed) for feed in feeds})


def create_layers(warehouse: Warehouse, reset: bool = False) -> None:
    """Create the four raw and four silver tables, keeping existing ones unless ``reset`` is set."""
    if reset:
        warehouse.reset()

    def create_feed_tables(feed: Feed) -> None:
        if not warehouse.exists(feed.raw_table):
            schema = feed.raw_schema.add(LAST_LOAD_KEY, "long")
            warehouse.create(
                feed.raw_table, schema, LAST_LOAD_KEY, hidden=[LAST_LOAD_KEY]
            )
        SilverTable(warehouse, feed).create()

    run_concurrently(warehouse.spark, create_feed_tables, FEEDS)


def import_raw(warehouse: Warehouse, raw_by_feed: Mapping[Feed, DataFrame]) -> None:
    """Import external loads into the raw layer. Must run before any files are extracted into it.

    Each load overwrites the stored load with the same ``load_id``, so imports are idempotent.
    """
    if warehouse.partitions(LOAD_LOG):
        raise ValueError(
            "imported ids could clash with those of the files already extracted"
        )

    def import_feed(feed: Feed) -> None:
        df = select_required_columns(raw_by_feed[feed], feed.raw_schema.names)
        if warehouse.partitions(feed.raw_table):
            imported_load_ids = [
                load_id for (load_id,) in df.select("load_id").distinct().collect()
            ]
            retained_df = warehouse.read(feed.raw_table).filter(
                ~F.col("load_id").isin(imported_load_ids)
            )
            df = df.unionByName(retained_df)
        output_df = df.withColumn(LAST_LOAD_KEY, F.col("load_id"))
        warehouse.put_partitions(
            feed.raw_table, output_df, LAST_LOAD_KEY, whole=True, hidden=[LAST_LOAD_KEY]
        )

    run_concurrently(warehouse.spark, import_feed, raw_by_feed)


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """List every table in the namespace with its layer, column count and row count."""

    def compute_table_stats(table: str) -> DataFrame:
        df = warehouse.read(table)
        return df.agg(
            F.lit(table.partition("_")[0]).alias("layer"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return union_labelled(
        "table_name",
        {table: compute_table_stats(table) for table in warehouse.tables()},
    )


def raw_fingerprints(warehouse: Warehouse, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
    """Compute row and null counts, text length and last load time to reconcile raw layer copies."""

    def compute_fingerprint(feed: Feed) -> DataFrame:
        null_count = sum(F.isnull(name).cast("int") for name in feed.cells)
        text_length = sum(F.zeroifnull(F.length(name)) for name in feed.cells)
        return warehouse.read(feed.raw_table).agg(
            F.count("*").alias("raw_rows"),
            F.zeroifnull(F.sum(null_count)).alias("null_cells"),
            F.zeroifnull(F.sum(text_length)).alias("text_length"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    return union_feeds(feeds, compute_fingerprint)


def ingest_audit(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report the row count, running total, and start and end times for each feed and load."""
    ingested_df = union_feeds(
        raw_by_feed, lambda feed: raw_by_feed[feed].select("load_id", "loaded_at")
    )
    load_stats = ingested_df.groupBy("feed", "load_id").agg(
        F.count("*").alias("row_count"),
        F.min("loaded_at").alias("started_at"),
        F.max("loaded_at").alias("finished_at"),
    )
    running_total = F.sum("row_count").over(
        Window.partitionBy("feed").orderBy("load_id")
    )
    return load_stats.select(
        "feed",
        "load_id",
        "row_count",
        running_total.alias("running_total"),
        "started_at",
        "finished_at",
    )
