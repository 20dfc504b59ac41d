"""Streaming ingestion of export files from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripledger.plans.extract import load_files
from tripledger.runtime import configure_file_listing
from tripledger.sources.landing import list_files
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.runner import start_job

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def watch_exports(
    warehouse: Warehouse,
    folder: str,
    year: int,
    files_per_batch: int = 1_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each new export for ``year`` under ``folder`` once, with one load per micro-batch.

    The stream contains only file paths. The extract stage reads the contents, splitting large
    files across tasks, and its load log makes batch retries idempotent.
    """
    configure_file_listing(warehouse.spark)
    file_stream = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(_FILE_COLUMNS)
        # Raise maxFileAge so newly copied files with old modification times are not skipped.
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .load(folder)
        .select("_metadata.file_path")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_files(warehouse, [row.file_path for row in batch_df.collect()], year)

    return start_job(warehouse, f"exports_{year}", file_stream, process_batch, interval)


def ingest_available_exports(
    warehouse: Warehouse, folder: str, year: int, files_per_batch: int = 1_000
) -> None:
    """Run ``watch_exports`` on all available files and log empty files as failed.

    Spark's file sources skip zero-byte files, so these are detected by listing the folder.
    """
    available_files = list_files(warehouse.spark, folder)
    watch_exports(warehouse, folder, year, files_per_batch).awaitTermination()
    load_files(warehouse, available_files, year)
