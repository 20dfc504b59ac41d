"""Test data builders and fault injection helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripledger.schema import Feed
from tripledger.sources.warehouse import Warehouse


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def raw_table(feed: Feed, columns: str, *rows: Sequence) -> pa.Table:
    """Build a raw table from the space-separated ``columns``. Load order defaults to row order."""
    records = [
        {"row_id": row_id, "load_id": 1, "loaded_at": datetime(2025, 1, 1)}
        | dict(zip(columns.split(), row, strict=True))
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(feed.raw_schema))


def create_raw_df(
    spark: SparkSession, feed: Feed, columns: str, *rows: Sequence
) -> DataFrame:
    return spark.createDataFrame(raw_table(feed, columns, *rows), feed.raw_schema)


def write_export(
    output_dir: Path, feed: Feed, columns: str, *rows: Sequence, year: int = 2025
) -> Path:
    """Write a CSV export. Columns not defined by the feed are used as headers unchanged."""
    header = [feed.headers.get(name, name) for name in columns.split()]
    lines = (";".join(cell or "" for cell in row) + "\r\n" for row in (header, *rows))
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / feed.file_name(year)
    path.write_bytes("".join(lines).encode("latin-1"))
    return path


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as tuples in ascending order, nulls last."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def before_each_write(look_at: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``look_at`` on each DataFrame before its Parquet write, including intermediate ones."""
    original_write = DataFrameWriter.parquet

    def write_with_callback(
        self: DataFrameWriter, *args: object, **options: object
    ) -> None:
        look_at(self._df)
        original_write(self, *args, **options)

    with patch.object(DataFrameWriter, "parquet", write_with_callback):
        yield


@contextmanager
def stopping_at(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to ``table``, then inject a failure and assert that the job raises."""
    original_write = Warehouse._write
    write_attempts = []

    def failing_write(self: Warehouse, name: str, *args: object) -> str:
        write_attempts.append(name)
        if name == table and write_attempts.count(table) > after:
            raise RuntimeError("stopped on purpose")
        return original_write(self, name, *args)

    with patch.object(Warehouse, "_write", failing_write):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
