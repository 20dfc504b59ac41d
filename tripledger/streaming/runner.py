"""Helpers for starting streaming jobs and reading or replaying raw data as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.operators.ordered import estimate_range_boundaries
from tripledger.runtime import run_concurrently, scratch_path
from tripledger.schema import Feed
from tripledger.sources.warehouse import Warehouse


def read_raw_stream(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the raw schema of ``feed``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(feed.raw_schema).options(**options).parquet(folder)


def start_job(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the job's warehouse checkpoint.

    ``interval`` is the trigger interval, such as "5 minutes". If omitted, the job processes all
    available data and stops. Spark replays uncommitted batches, so ``process_batch`` must be
    idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=warehouse.checkpoint_folder(job_name))
    )


def _strip_tax_ids(raw_df: DataFrame) -> DataFrame:
    """Drop tax IDs to keep them out of the shared scratch folder; no streaming job reads them."""
    return raw_df.drop("traveler_tax_id")


def replay_as_stream(raw_df: DataFrame, feed: Feed, parts: int = 3) -> DataFrame:
    """Replay ``raw_df`` as a stream of roughly ``parts`` micro-batches, in no guaranteed order."""
    spark = raw_df.sparkSession
    raw_df = _strip_tax_ids(raw_df)
    folder = scratch_path(spark, f"replay-{feed.name}")
    raw_df.write.option("maxRecordsPerFile", math.ceil(raw_df.count() / parts)).parquet(
        folder
    )
    files = spark.read.schema(raw_df.schema).parquet(folder).inputFiles()
    return read_raw_stream(spark, folder, feed, math.ceil(len(files) / parts))


def replay_in_order(
    tables: dict[Feed, DataFrame], parts: int = 3
) -> Iterator[list[DataFrame]]:
    """Replay raw tables as streams in ``parts`` chunks, ordered by ``loaded_at``.

    Yields the same list of streams, one per table, after each chunk is written.
    This lets a new job backfill historical data in manageable batches.
    """
    tables = {feed: _strip_tax_ids(df) for feed, df in tables.items()}
    first_df = next(iter(tables.values()))
    spark = first_df.sparkSession
    folders = {feed: scratch_path(spark, f"replay-{feed.name}") for feed in tables}
    epoch_sec = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', loaded_at)")

    for start, end in pairwise(
        [-math.inf, *estimate_range_boundaries(first_df, epoch_sec, parts), math.inf]
    ):
        chunks = {
            feed: df.filter((epoch_sec > start) & (epoch_sec <= end))
            for feed, df in tables.items()
        }
        run_concurrently(
            spark,
            lambda feed: chunks[feed].write.parquet(folders[feed], "append"),
            chunks,
        )
        yield [read_raw_stream(spark, folder, feed) for feed, folder in folders.items()]
