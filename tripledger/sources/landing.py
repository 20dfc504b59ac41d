"""Utilities for the landing folder, where deliveries of export files arrive.

Files may be nested at any depth and are identified by path, so every delivery needs its own
subfolder. Partition folders named ``delivery_id=<n>`` and ``file_id=<n>`` are optional: the first
groups files in reports, and the second defines their arrival order.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripledger.runtime import make_folder, configure_file_listing, prepare_workers

_MAX_NAME_LENGTH = 200


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """List all file URIs under ``folder``, including empty files, in the ``_metadata`` format."""
    configure_file_listing(spark)
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return sorted(uri.replace(":///", ":/", 1) for uri in files_df.inputFiles())


def extract_partition_number(path_column: str, name: str) -> Column:
    """Extract ``n`` from the ``<name>=<n>`` folder in ``path_column``, or null if absent."""
    return (
        F.regexp_extract(path_column, rf"/{name}=(-?\d+)/", 1)
        .try_cast("bigint")
        .alias(name)
    )


def describe_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per ``path`` with its parsed ``file_name``, ``delivery_id`` and ``file_id``."""
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    return paths_df.select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        extract_partition_number("path", "delivery_id"),
        extract_partition_number("path", "file_id"),
    )


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Write a table of archived deliveries to a landing folder directly from the executors.

    ``archive_df`` has ``delivery_id``, ``file_id``, ``file_name`` and ``file_bytes``. Each file is
    written to a temporary path and then renamed, so watchers and retried tasks never see a partial
    file.
    """
    prepare_workers(archive_df.sparkSession)
    uri = make_folder(archive_df.sparkSession, folder)
    filesystem, root = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    def write_partition(files: Iterator[Row]) -> None:
        for file in files:
            *subfolders, name = _safe_path_segments(file.file_name)
            partition_path = f"delivery_id={file.delivery_id}/file_id={file.file_id}"
            target_folder = "/".join([root, partition_path, *subfolders])
            temp_path = f"{target_folder}/.{uuid.uuid4().hex}"
            filesystem.create_dir(target_folder)
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(file.file_bytes)
            filesystem.move(temp_path, f"{target_folder}/{name}")

    archive_df.select(
        "delivery_id", "file_id", "file_name", "file_bytes"
    ).foreachPartition(write_partition)


def _safe_path_segments(file_name: str) -> list[str]:
    """Encode an arbitrary file name as safe path segments.

    The segments prevent path traversal, are not treated as hidden by Spark, and stay within file
    system name length limits.
    """
    encoded = quote(file_name, safe="")
    end_offsets = range(len(encoded), 0, -_MAX_NAME_LENGTH) or [0]
    parts = (
        encoded[max(end - _MAX_NAME_LENGTH, 0) : end] for end in reversed(end_offsets)
    )
    return [part if re.match("[A-Za-z0-9]", part) else f"file{part}" for part in parts]
