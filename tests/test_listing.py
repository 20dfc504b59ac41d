"""Tests that a landing directory with many small files is listed and read in few tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pytest

from tests.builders import write_export, collect_sorted_rows
from tests.odd_data import write_data_set
from tripledger.queries import loading
from tripledger.schema import LEGS
from tripledger.sources.delimited import CsvScan
from tripledger.sources.landing import list_files
from tripledger.streaming.ingest import watch_exports

NUM_FILES = 80
DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture(autouse=True)
def unset_listing_tasks(spark) -> Iterator[None]:
    spark.conf.unset(DISCOVERY_PARALLELISM_KEY)
    yield
    spark.conf.unset(DISCOVERY_PARALLELISM_KEY)


@pytest.fixture
def landing(tmp_path) -> str:
    for file_id in range(NUM_FILES):
        write_export(tmp_path / f"file_id={file_id}", LEGS, "trip_id", [str(file_id)])
    return str(tmp_path)


@pytest.fixture
def job_group(spark) -> Iterator[str]:
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    yield group_id
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def get_max_listing_tasks(spark, job_group: str) -> int:
    """Return the maximum task count of any file listing job in the job group."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
    jobs = map(context.statusStore().job, job_ids)
    return max(
        job.numTasks() for job in jobs if "Listing leaf files" in str(job.description())
    )


def get_task_limit(spark) -> int:
    return max(spark.sparkContext.defaultParallelism, NUM_FILES // 2)


def test_streaming_file_listing_avoids_one_task_per_file(
    spark, warehouse, landing, job_group
):
    streaming_query = watch_exports(warehouse, landing, 2025)
    streaming_query.awaitTermination()
    assert get_max_listing_tasks(spark, job_group) <= get_task_limit(spark)
    assert get_max_listing_tasks(spark, streaming_query.runId) <= get_task_limit(spark)
    stored_rows = collect_sorted_rows(
        warehouse.read(LEGS.raw_table), "row_id", "trip_id"
    )
    assert stored_rows == [(file_id + 1, str(file_id)) for file_id in range(NUM_FILES)]


def test_listing_respects_session_discovery_parallelism(spark, landing, job_group):
    spark.conf.set(DISCOVERY_PARALLELISM_KEY, 3)
    assert len(list_files(spark, landing)) == NUM_FILES
    assert get_max_listing_tasks(spark, job_group) == 3


@pytest.mark.parametrize(
    "query",
    [
        loading.strict_export_load,
        loading.export_null_tokens,
        loading.compact_raw_layer,
        loading.extract_raw_layer,
        loading.append_deliveries_and_refresh,
        loading.export_header_drift,
        loading.exports_to_declared,
    ],
)
def test_listing_avoids_one_task_per_delivery(spark, tmp_path, job_group, query):
    data_dir = write_data_set(str(tmp_path), rows=0, deliveries=45)
    assert query(spark, data_dir).collect()
    assert get_max_listing_tasks(spark, job_group) <= get_task_limit(spark)


@pytest.fixture
def small_splits(spark, settings) -> Iterator[None]:
    """Use 4 MB input splits regardless of the number of cores."""
    settings("spark.sql.files.maxPartitionBytes", "4m")
    spark.conf.set(MIN_PARTITIONS_KEY, 1)
    spark.conf.unset(OPEN_COST_KEY)
    yield
    spark.conf.unset(MIN_PARTITIONS_KEY)
    spark.conf.unset(OPEN_COST_KEY)


def get_max_stage_tasks(spark, job_group: str) -> int:
    """Return the maximum task count of any stage in the job group."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize("open_cost, tasks", [(None, 3), ("4m", NUM_FILES)])
def test_scan_respects_and_preserves_open_cost_config(
    spark, landing, small_splits, open_cost, tasks
):
    if open_cost:
        spark.conf.set(OPEN_COST_KEY, open_cost)
    records_df = CsvScan(spark, list_files(spark, landing)).records(
        LEGS.file_name(2025)
    )
    assert spark.conf.get(OPEN_COST_KEY, None) == open_cost
    assert records_df.rdd.getNumPartitions() == tasks
    assert sorted(int(record.cells[0]) for record in records_df.collect()) == list(
        range(NUM_FILES)
    )


@pytest.mark.parametrize(
    "query",
    [
        loading.strict_export_load,
        loading.export_null_tokens,
        loading.compact_raw_layer,
        loading.extract_raw_layer,
        loading.export_header_drift,
        loading.append_deliveries_and_refresh,
        loading.exports_to_declared,
    ],
)
def test_small_deliveries_are_coalesced_into_few_tasks(
    spark, tmp_path, job_group, small_splits, query
):
    data_dir = write_data_set(str(tmp_path), rows=0, deliveries=20)
    assert query(spark, data_dir).collect()
    assert get_max_stage_tasks(spark, job_group) <= get_task_limit(spark)
