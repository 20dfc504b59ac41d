from __future__ import annotations

from contextlib import suppress
from datetime import timedelta
from itertools import count
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, create_raw_df, collect_sorted_rows
from tripledger.plans.layers import create_layers, import_raw
from tripledger.runtime import find_idle_scratch_folders, materialize, shared_folder
from tripledger.schema import FEEDS, TRIPS
from tripledger.sources.warehouse import Warehouse


def create_failing_df(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    return spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "write failed").isNull()
    )


def test_failed_replace_preserves_existing_data(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    with pytest.raises(Exception, match="write failed"):
        warehouse.replace("t", create_failing_df(spark))
    assert collect_sorted_rows(warehouse.read("t")) == [(0,), (1,)]
    assert collect_sorted_rows(warehouse.replace("t", spark.range(5, 6))) == [(5,)]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    snapshot_df = warehouse.replace("t", spark.range(2))
    warehouse.replace("t", snapshot_df.selectExpr("string(id + 10) AS text"))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_rows(warehouse.read("t"), "text") == [("10",), ("11",)]


@pytest.mark.parametrize("partitioned", [False, True])
def test_schema_change_is_atomic_when_interrupted_at_any_statement(
    spark, warehouse, partitioned
):
    def overwrite_table(df):
        if partitioned:
            warehouse.put_partitions("t", df, "part", whole=True)
        else:
            warehouse.replace("t", df)

    def sql_with_injected_failure(statement):
        if next(statement_counter) == fail_at:
            raise InterruptedError
        return original_sql(statement)

    old_df = create_df(spark, "a int, part int", [(1, 1), (2, 2)])
    new_df = create_df(
        spark, "b string, c string, part int", [("x", "y", 2), ("x", "y", 3)]
    )
    overwrite_table(old_df)
    overwrite_table(old_df)
    original_sql, observed_versions = spark.sql, []
    for fail_at in range(5):
        statement_counter = count()
        with patch.object(spark, "sql", sql_with_injected_failure), suppress(
            InterruptedError
        ):
            overwrite_table(new_df)
        observed_versions.append(
            [collect_sorted_rows(old_df), collect_sorted_rows(new_df)].index(
                collect_sorted_rows(warehouse.read("t"))
            )
        )
    assert observed_versions == sorted(observed_versions) and set(
        observed_versions
    ) == {0, 1}


def test_rejected_write_leaves_schema_unchanged(spark, warehouse):
    warehouse.replace("whole", spark.range(1))
    warehouse.put_partition("parts", spark.range(1), "part", 1, hidden=["part"])
    df = create_df(spark, "id string, more int", [("x", 1)])
    for table, expected_error in (
        ("whole", "not partitioned"),
        ("parts", "another type"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            warehouse.put_partition(table, df, "part", 2)
        assert warehouse.read(table).columns == ["id"]


def test_replace_all_publishes_nothing_if_one_write_fails(spark, warehouse):
    warehouse.replace("good", spark.range(1))
    with pytest.raises(Exception, match="write failed"):
        warehouse.replace_all({"good": spark.range(3), "bad": create_failing_df(spark)})
    assert warehouse.tables() == ["good"]
    assert warehouse.read("good").count() == 1


def test_overwrites_individual_partitions_with_schema_evolution(spark, warehouse):
    initial_df = create_df(
        spark, "a string, part int", [("x", 1), ("y", -2), ("z", None)]
    )
    warehouse.put_partitions("t", initial_df, "part")
    warehouse.put_partition(
        "t", create_df(spark, "`b c` string", [("new",)]), "part", None
    )
    warehouse.put_partition("t", initial_df.limit(0), "part", 1)
    assert warehouse.partitions("t") == {1, -2, None}
    stored_rows = collect_sorted_rows(warehouse.read("t"), "a", "b c", "part")
    assert stored_rows == [("y", None, -2), (None, "new", None)]
    with pytest.raises(ValueError, match="unpartitioned"):
        warehouse.replace("t", warehouse.read("t"))


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse):
    old_file = warehouse.replace("t", spark.range(1)).inputFiles()[0]
    warehouse.replace("t", spark.range(2))
    warehouse.put_partition("p", spark.range(1), "part", 1)
    assert warehouse.superseded_folders() == [old_file.rpartition("/")[0]]
    assert Path(urlparse(old_file).path).exists()


def test_layers_are_preserved_unless_reset(spark, warehouse):
    create_layers(warehouse)
    for _ in range(2):
        import_raw(
            warehouse, {TRIPS: create_raw_df(spark, TRIPS, "trip_id", ["1"], ["1"])}
        )
    files = warehouse.read(TRIPS.raw_table).inputFiles()
    checkpoint_dir = warehouse.checkpoint_folder("j")

    reopened = Warehouse(spark, warehouse.namespace)
    create_layers(reopened)
    assert reopened.read(TRIPS.raw_table).count() == 2
    assert reopened.checkpoint_folder("j") == checkpoint_dir

    create_layers(reopened, reset=True)
    assert reopened.read(TRIPS.raw_table).count() == 0
    assert reopened.checkpoint_folder("j") != checkpoint_dir
    assert all(Path(urlparse(file).path).exists() for file in files)
    for feed in FEEDS:
        assert set(reopened.read(feed.raw_table).schema) == set(feed.raw_schema)
        assert reopened.read(feed.silver_table).schema == feed.silver_schema


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in file
        for file in materialize(spark.range(1)).inputFiles()
    )


def test_completed_scratch_folders_are_listed_after_idle_threshold(spark):
    folder = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path).parent
    assert f"file:{folder}" in find_idle_scratch_folders(spark, timedelta(0))
    assert f"file:{folder}" not in find_idle_scratch_folders(spark, timedelta(hours=1))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
