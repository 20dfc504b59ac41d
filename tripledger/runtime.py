"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import io
import tempfile
import threading
import time
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from datetime import timedelta
from pathlib import Path
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripledger.operators.columns import columns_to_ddl, literal, quoted

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes building plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let batch and streaming jobs reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Lower bound for sessions whose executors have not all registered yet.
_MIN_LISTING_TASKS = 32
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = 128 << 10
_CODE_ARCHIVE = "tripledger-workers.zip"
_archive_lock = threading.Lock()
_distribution_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("tripledger")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, preferring the AQE initial partition count if set."""
    aqe_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_count or spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="tripledger-")
        spark.conf.set(SHARED_FOLDER_SETTING, folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, namespaced by Spark application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tripledger-{app_id}/{prefix}-{uuid.uuid4().hex}"


def find_idle_scratch_folders(spark: SparkSession, retention: timedelta) -> list[str]:
    """Return the scratch directories of any application not modified within ``retention``.

    Intermediate results are not needed after their job or micro-batch ends, so these directories
    are safe to delete if ``retention`` exceeds the longest job or micro-batch duration.
    """
    filesystem, pattern = _resolve_hadoop_path(
        spark, f"{shared_folder(spark)}/tripledger-*/step-*"
    )
    cutoff_ms = 1000 * (time.time() - retention.total_seconds())
    idle_entries = (
        entry
        for entry in filesystem.globStatus(pattern)
        if entry.getModificationTime() <= cutoff_ms
    )
    return sorted(entry.getPath().toString() for entry in idle_entries)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using Spark's configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its URI."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match ``pattern``."""
    filesystem, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [entry.getPath().toString() for entry in filesystem.globStatus(path) or ()]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def configure_file_listing(spark: SparkSession) -> None:
    """Limit parallel file listing to about one task per core instead of one task per path.

    Per-task result overhead is several times larger than a file's listing entry. An explicitly
    configured parallelism is not overridden.
    """
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
        parallelism = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
        spark.conf.set(_LISTING_TASKS_SETTING, parallelism)


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Lower the file open cost so scans ``pinned`` in this context pack many small files per task.

    Spark's default open cost is 4 MB, so the number of tasks, task results and output files grows
    with the number of input files, however small. An explicitly configured open cost is not
    overridden.
    """
    with _archive_lock:
        was_unset = spark.conf.get(_OPEN_COST_SETTING, None) is None
        if was_unset:
            spark.conf.set(_OPEN_COST_SETTING, _OPEN_COST)
        try:
            yield
        finally:
            if was_unset:
                spark.conf.unset(_OPEN_COST_SETTING)


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to Python workers and cap the Arrow batch size for long strings.

    An explicitly configured batch size is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    with _distribution_lock:
        if not any(
            path.endswith(_CODE_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(_write_code_archive(spark))


def _write_code_archive(spark: SparkSession) -> str:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )

    folder = scratch_path(spark, "code")
    filesystem, path = _resolve_hadoop_path(spark, f"{folder}/{_CODE_ARCHIVE}")
    with closing(filesystem.create(path)) as stream:
        stream.write(buffer.getvalue())
    return f"{make_folder(spark, folder)}/{_CODE_ARCHIVE}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This truncates lineage and survives executor loss. Parquet is used rather than an RDD
    checkpoint so that downstream steps can prune columns and plan joins from the actual size.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``df`` bucketed and sorted by ``keys``, so joins on them avoid a shuffle."""
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    num_buckets = get_shuffle_partitions(spark)
    write_buckets(df.repartition(num_buckets, *keys), path, keys, num_buckets)
    return read_buckets(spark, df.schema, path, keys, num_buckets)


def write_buckets(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new directory as Parquet files bucketed and sorted by ``keys``."""
    table = f"buckets_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
        table, path=folder
    )
    # Bucketing needs a catalog entry. The table is external, so dropping it keeps the files.
    df.sparkSession.sql(f"DROP TABLE {table}")


def read_buckets(
    spark: SparkSession,
    schema: StructType,
    folder: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of ``write_buckets`` with its bucketing metadata available to Spark."""
    table = f"buckets_{uuid.uuid4().hex}"
    columns = ", ".join(map(quoted, keys))
    spark.sql(
        f"CREATE TABLE {table} ({columns_to_ddl(schema)}) USING parquet CLUSTERED BY ({columns}) "
        f"SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION {literal(folder)}"
    )
    bucketed_df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df


def pinned(df: DataFrame, tasks: Iterable[int] | None = None) -> DataFrame:
    """Pin the physical plan of ``df`` so every action reuses its file splits and shuffle output.

    Nothing is persisted and lineage is preserved, so data lost with an executor is recomputed.
    ``tasks`` lists the partition IDs to keep; other partitions are pruned without being read.
    """
    spark, jdf = df.sparkSession, df._jdf
    rdd = jdf.queryExecution().toRdd()
    if tasks is not None:
        partition_ids = spark._jvm.PythonUtils.toSeq(sorted(tasks)).toSet()
        rdd = spark._jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
            rdd, partition_ids
        )
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(rdd, jdf.schema(), False)
    return DataFrame(pinned_jdf, spark)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` for a few independent items, one thread each, and return the results.

    This overlaps one Spark job's straggler tasks with the other jobs. If a job fails, its
    exception is raised after the rest have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
