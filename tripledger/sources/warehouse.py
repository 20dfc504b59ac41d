"""Versioned Parquet tables with atomic writes in a Spark catalog namespace."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripledger.operators.columns import columns_to_ddl, literal, quoted
from tripledger.runtime import (
    folder_bytes,
    glob,
    make_folder,
    run_concurrently,
    scratch_path,
)

_GENERATION_PROPERTY = "tripledger.generation"
# <location>/<generation>/<table>/<write>[/<column>=<value>], as created by ``Warehouse._write``.
_DATA_FOLDER_PATTERN = re.compile(
    r".*/[0-9a-f]{12}/[^/]+/[0-9a-f]{32}(/[^/=]+=[^/]+)?(?=/)"
)
# Spark's partition folder name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = int | None


def _partition_value(folder: str) -> Partition:
    raw_value = folder.rpartition("=")[2]
    return None if raw_value in (_NULL_PARTITION, "null") else int(raw_value)


@dataclass(frozen=True)
class _TableSnapshot:
    """A table version, stored in ``folder`` or, if partitioned by ``column``, in ``partitions``."""

    schema: StructType
    folder: str
    column: str | None = None
    partitions: Mapping[Partition, str] = field(default_factory=dict)
    hidden: Collection[str] = ()


class Warehouse:
    """Reads and atomically writes the tables in one namespace.

    Spark's overwrite mode truncates a table before the write is known to succeed. Here every write
    goes to a new folder, and each table is a view over its current version, an external table in
    the ``<namespace>_versions`` namespace. A commit registers the next version and then atomically
    repoints the view, whether it changes rows, partitions or columns. Readers see either the old
    or the new snapshot, and a failed job can safely be rerun. Files are never deleted. Concurrent
    writers to the same table are not supported.

    ``hidden`` columns hold writer metadata. They are stored but excluded from the view.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        """Open ``namespace``, creating it at ``location`` (or Spark's default) if needed."""
        self.spark = spark
        self.namespace = namespace
        self._versions = f"{namespace}_versions"
        location_clause = f"LOCATION {literal(location)}" if location else ""
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} {location_clause}"
        )
        metadata = dict(
            spark.sql(f"DESCRIBE NAMESPACE EXTENDED {quoted(namespace)}").collect()
        )
        self._location = metadata["Location"].rstrip("/")
        location_clause = f"LOCATION {literal(f'{self._location}/versions')}"
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self._versions)} {location_clause}"
        )
        match = re.search(
            rf"\({re.escape(_GENERATION_PROPERTY)},(\w+)\)",
            metadata.get("Properties", ""),
        )
        self._generation = match[1] if match else self._start_generation()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse with a new, empty namespace in the shared scratch folder."""
        return cls(
            spark, f"tripledger_{uuid.uuid4().hex}", scratch_path(spark, "warehouse")
        )

    def name_of(self, table: str) -> str:
        """Return the quoted, namespace-qualified SQL name of ``table``."""
        return f"{quoted(self.namespace)}.{quoted(table)}"

    def tables(self) -> list[str]:
        return self._tables_in(self.namespace)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name_of(table))

    def stored(self, table: str) -> DataFrame:
        """Read ``table``, including its hidden columns."""
        return self.spark.table(self._version_name(table, self._version(table)))

    def partitions(self, table: str) -> set[Partition]:
        """Return partition values using only the catalog; empty if ``table`` does not exist."""
        return set(self._partition_folders(table, self._version(table)))

    def partition_bytes(self, table: str) -> dict[Partition, int]:
        folders = self._partition_folders(table, self._version(table))
        return {
            value: folder_bytes(self.spark, folder) for value, folder in folders.items()
        }

    def partition_files(self, table: str) -> dict[Partition, list[str]]:
        folders = self._partition_folders(table, self._version(table))
        return {
            value: glob(self.spark, folder, "part-*")
            for value, folder in folders.items()
        }

    def checkpoint_folder(self, job: str) -> str:
        """Return a streaming job's checkpoint location. A reset gives every job a new one."""
        return f"{self._location}/{self._generation}/checkpoints/{job}"

    def create(
        self, table: str, schema: StructType, column: str, hidden: Collection[str] = ()
    ) -> None:
        """Create an empty table partitioned by ``column``, or add missing columns if it exists."""
        self._publish_partitions(table, schema, column, {}, hidden)

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet files as ``table`` without copying them."""
        self._publish_whole(table, self.spark.read.parquet(path).schema, path)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table's data and schema, and return the stored table."""
        self._publish_whole(table, rows.schema, self._write(table, rows))
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables, publishing them only after all writes have succeeded."""
        paths = run_concurrently(
            self.spark, lambda name: self._write(name, tables[name]), tables
        )
        folders = dict(zip(tables, paths))

        def publish(table: str) -> None:
            self._publish_whole(table, tables[table].schema, folders[table])

        run_concurrently(self.spark, publish, tables)

    def put_partition(
        self,
        table: str,
        rows: DataFrame,
        column: str,
        value: Partition,
        *,
        drop: Collection[Partition] = (),
        whole: bool = False,
        hidden: Collection[str] = (),
    ) -> None:
        """Overwrite the partition where ``column`` is ``value`` with ``rows``, which may be empty.

        Creates the table if needed and adds any missing columns. The same commit removes the
        partitions in ``drop`` or, if ``whole`` is true, replaces the table's data and schema.
        """
        if column not in rows.columns:
            rows = rows.withColumn(column, F.lit(value).cast("bigint"))
        folders = {value: self._write(table, rows.drop(column))}
        self._publish_partitions(
            table, rows.schema, column, folders, hidden, drop, whole
        )

    def put_partitions(
        self,
        table: str,
        rows: DataFrame,
        column: str,
        *,
        drop: Collection[Partition] = (),
        clear: Collection[Partition] = (),
        whole: bool = False,
        hidden: Collection[str] = (),
    ) -> None:
        """Overwrite the partition for each value of the integer ``column`` in ``rows``.

        Partitions in ``clear`` that receive no rows are kept as empty partitions. See
        ``put_partition`` for the other options.
        """
        root = self._write(table, rows, column)
        folders = {value: f"{root}/{column}={value}" for value in clear}
        for folder in folders.values():
            make_folder(self.spark, folder)
        folders |= {
            _partition_value(folder): folder for folder in glob(self.spark, root, "*=*")
        }
        self._publish_partitions(
            table, rows.schema, column, folders, hidden, drop, whole
        )

    def reset(self) -> None:
        """Drop the namespace's views and external tables from the catalog, keeping their files."""
        for namespace in (self.namespace, self._versions):
            for table in self._tables_in(namespace):
                table_type = self._metadata(namespace, table).tableType().name()
                if table_type != "MANAGED":
                    object_type = "VIEW" if table_type == "VIEW" else "TABLE"
                    self.spark.sql(
                        f"DROP {object_type} {quoted(namespace)}.{quoted(table)}"
                    )
        self._generation = self._start_generation()

    def superseded_folders(self) -> list[str]:
        """List data folders that no table references. Delete them only while no job is running."""

        def get_data_folders(df: DataFrame) -> set[str]:
            return {
                match[0]
                for match in map(_DATA_FOLDER_PATTERN.match, df.inputFiles())
                if match
            }

        all_files_df = self.spark.read.load(
            self._location, "binaryFile", recursiveFileLookup=True
        )
        in_use = (
            get_data_folders(self.read(table))
            for table in self.tables()
            if self._version(table)
        )
        return sorted(get_data_folders(all_files_df).difference(*in_use))

    def _start_generation(self) -> str:
        """Store and return a new generation id, the subfolder for writes until the next reset."""
        generation = uuid.uuid4().hex[:12]
        self.spark.sql(
            f"ALTER NAMESPACE {quoted(self.namespace)} "
            f"SET PROPERTIES ('{_GENERATION_PROPERTY}' = '{generation}')"
        )
        return generation

    def _write(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> str:
        folder = f"{self._location}/{self._generation}/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(folder, partitionBy=partition_by)
        return folder

    def _publish_whole(self, table: str, schema: StructType, folder: str) -> None:
        version = self._version(table)
        if version and self._partition_column(table, version):
            raise ValueError(f"{self.name_of(table)} is not an unpartitioned table")
        self._switch(table, version + 1, _TableSnapshot(schema, folder))

    def _publish_partitions(
        self,
        table: str,
        schema: StructType,
        column: str,
        folders: Mapping[Partition, str],
        hidden: Collection[str],
        drop: Collection[Partition] = (),
        whole: bool = False,
    ) -> None:
        version = self._version(table)
        if version and not whole:
            if self._partition_column(table, version) != column:
                raise ValueError(
                    f"{self.name_of(table)} is not partitioned by {column}"
                )
            old_schema = self.stored(table).schema
            old_folders = self._partition_folders(table, version)
            schema = _merge_schemas(old_schema, [f for f in schema if f.name != column])
            if schema == old_schema and old_folders.keys().isdisjoint(
                [*folders, *drop]
            ):
                # Adding partitions is already atomic, so no new version is needed.
                self._add_partitions(
                    self._version_name(table, version), column, folders
                )
                return
            hidden = {*hidden, *old_schema.names} - set(self.read(table).columns)
            folders = {
                value: old_folders[value] for value in old_folders.keys() - drop
            } | dict(folders)
        versions_folder = f"{self._location}/versions"
        self._switch(
            table,
            version + 1,
            _TableSnapshot(schema, versions_folder, column, folders, hidden),
        )

    def _switch(self, table: str, version: int, snapshot: _TableSnapshot) -> None:
        """Register ``version`` and repoint the view, keeping the previous one for active readers."""
        name = self._version_name(table, version)
        column = snapshot.column
        partition_clause = f"PARTITIONED BY ({quoted(column)})" if column else ""
        projection = ", ".join(
            quoted(c) for c in snapshot.schema.names if c not in snapshot.hidden
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_to_ddl(snapshot.schema)}) "
            f"USING parquet {partition_clause} LOCATION {literal(snapshot.folder)}"
        )
        self._add_partitions(name, column, snapshot.partitions)
        # CREATE OR REPLACE is not atomic: it drops the view before recreating it.
        command = "ALTER" if version > 1 else "CREATE"
        self.spark.sql(
            f"{command} VIEW {self.name_of(table)} AS SELECT {projection} FROM {name}"
        )
        if version > 2:
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self._version_name(table, version - 2)}"
            )

    def _add_partitions(
        self, name: str, column: str, folders: Mapping[Partition, str]
    ) -> None:
        partition_specs = [
            f"PARTITION ({quoted(column)} = {'NULL' if value is None else int(value)}) "
            f"LOCATION {literal(folder)}"
            for value, folder in folders.items()
        ]
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_specs)}")

    def _version_name(self, table: str, version: int) -> str:
        return f"{quoted(self._versions)}.{quoted(f'{table}_v{version}')}"

    def _version(self, table: str) -> int:
        """Return the current version of ``table``, or 0 if it is missing or unversioned."""
        if not self._catalog().tableExists(self._identifier(self.namespace, table)):
            return 0
        view_text = self._metadata(self.namespace, table).viewText()
        match = view_text.isDefined() and re.search(
            r"_versions`\.`\w+_v(\d+)`$", view_text.get()
        )
        return int(match[1]) if match else 0

    def _partition_column(self, table: str, version: int) -> str:
        metadata = self._metadata(self._versions, f"{table}_v{version}")
        return metadata.partitionColumnNames().mkString()

    def _partition_folders(self, table: str, version: int) -> dict[Partition, str]:
        """Return partition locations from the JVM catalog; SQL needs one query per partition."""
        if not (version and self._partition_column(table, version)):
            return {}
        identifier = self._identifier(self._versions, f"{table}_v{version}")
        partition_seq = self._catalog().listPartitions(
            identifier, self.spark._jvm.scala.Option.empty()
        )
        partitions = map(partition_seq.apply, range(partition_seq.size()))
        return {
            _partition_value(partition.spec().values().head()): unquote(
                str(partition.location())
            )
            for partition in partitions
        }

    def _tables_in(self, namespace: str) -> list[str]:
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(namespace)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def _catalog(self) -> JavaObject:
        return self.spark._jsparkSession.sessionState().catalog()

    def _identifier(self, namespace: str, table: str) -> JavaObject:
        parser = self.spark._jsparkSession.sessionState().sqlParser()
        return parser.parseTableIdentifier(f"{quoted(namespace)}.{quoted(table)}")

    def _metadata(self, namespace: str, table: str) -> JavaObject:
        return self._catalog().getTableMetadata(self._identifier(namespace, table))


def _merge_schemas(existing: StructType, incoming: list[StructField]) -> StructType:
    """Append new fields to ``existing``, rejecting type changes that conflict with stored files."""
    for f in incoming:
        if f.name in existing.names and columns_to_ddl([f]) != columns_to_ddl(
            [existing[f.name]]
        ):
            raise ValueError(f"column {f.name} is stored with another type")
    return StructType(
        [*existing, *(f for f in incoming if f.name not in existing.names)]
    )
