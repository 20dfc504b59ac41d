"""CSV reader for files with header drift and multiline quoted cells.

``spark.read.csv`` maps every file to one header by position, and with ``multiLine`` it reads each
file in a single task. An export is often one huge file per year, so this reader lets Spark split
files at any line and scans them twice. The first pass summarizes each split, and a window over each
file's summaries determines which splits start inside a quoted cell. The second pass assembles lines
into numbered records and parses them with Spark's CSV parser. Lines are never persisted, and only
records that span split boundaries are shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripledger.functions.text import clean_header
from tripledger.operators.columns import replace_null_tokens, union_all, union_labelled
from tripledger.runtime import (
    materialize,
    packing_small_files,
    pinned,
    configure_file_listing,
    prepare_workers,
    run_concurrently,
)
from tripledger.sources.landing import describe_files
from tripledger.sources.record_bounds import (
    RECORD_SCHEMA,
    SPLIT_SUMMARY_SCHEMA,
    Split,
    extract_records,
    summarize,
)

# Matches the content between the quotes of a quoted cell.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
# Default ``maxColumns`` limit of Spark's CSV parser.
_PARSER_MAX_COLUMNS = 20_480
# A Unicode noncharacter that does not occur in text. The parser defaults to NUL and then drops it.
_SENTINEL_CHAR = chr(0xFFFE)
# Broadcast the file headers (a few hundred bytes each) for scans of up to this many files.
_MAX_BROADCAST_FILES = 200_000


class CsvScan:
    """A scan over a set of CSV files that exposes their headers and records.

    Records end at LF or CRLF, and a quote opens a quoted cell only as its first character. Empty
    lines outside quotes and a leading UTF-8 byte order mark are skipped. A file is unreadable if it
    has no header or an odd number of quotes. Like Spark's own planner, the scan keeps a small
    amount of metadata per split in driver memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        separator: str = ";",
        encoding: str = "ISO-8859-1",
    ):
        """Run the first pass over the URIs in ``paths``. The encoding must be ASCII-compatible."""
        configure_file_listing(spark)
        prepare_workers(spark)
        self._spark = spark
        self._separator = separator
        self._encoding = encoding
        self._few_files = len(paths) <= _MAX_BROADCAST_FILES
        self._carried = []
        paths_by_name = defaultdict(list, {} if paths else {"": []})
        for path in paths:
            paths_by_name[path.rpartition("/")[2]].append(path)
        line_dfs = run_concurrently(
            spark, partial(_read_lines, spark), paths_by_name.values()
        )
        with packing_small_files(spark):
            # Both passes must see the same splits.
            self._lines = dict(zip(paths_by_name, map(pinned, line_dfs)))

        summaries_df = union_all(self._lines.values()).mapInArrow(
            partial(summarize, separator=ord(separator)),
            from_arrow_schema(SPLIT_SUMMARY_SCHEMA),
        )
        files_df = describe_files(spark, paths).select(
            "path", "file_name", _file_hash("path")
        )
        splits_df = materialize(
            _propagate_split_state(summaries_df).join(files_df, "file")
        )
        self._splits: dict[str, dict[tuple[int, int], Split]] = defaultdict(dict)
        split_rows = splits_df.select(
            "file_name", "file", "split", "header_runs_on", *Split._fields
        ).collect()
        for row in split_rows:
            self._splits[row.file_name][row.file, row.split] = Split(*row[4:])
        self._files = self._with_header(
            splits_df, {row.file_name for row in split_rows if row.header_runs_on}
        )

    @property
    def files(self) -> DataFrame:
        """The readable files, with ``path``, cleaned ``header`` and ``record_count``."""
        return self._files.select("path", "header", "record_count")

    def carry(self, files_df: DataFrame) -> None:
        """Limit the scan to each ``path`` in ``files_df`` and add its other columns to records."""
        self._files = materialize(self._files.join(files_df, "path"))
        self._carried += [name for name in files_df.columns if name != "path"]
        vars(self).pop("_columns", None)

    def header_names(self, file_name: str) -> list[str]:
        """Return the distinct header names of files named ``file_name`` that have data records."""
        return sorted(
            column.name for column in self._columns if column.file_name == file_name
        )

    def records(self, file_name: str, **per_file_columns: Column) -> DataFrame:
        """Return the data records of the readable files named ``file_name``.

        Each record has its ``path``, a 1-based ``record_no`` within the file, ``cells`` (null where
        empty or missing), the record and header cell counts, and a ``malformed`` flag set when the
        counts differ. ``per_file_columns`` are computed once per file from its ``header``.
        """
        files_df = self._files.where(F.col("file_name") == file_name)
        files_df = files_df.withColumns(
            {**per_file_columns, "header_cells": F.size("header")}
        )
        file_columns = ["path", *self._carried, *per_file_columns]
        files_df = files_df.select("file", *file_columns, "header_cells")
        raw_df = self._whole_records(file_name).unionByName(
            self._crossing_records(file_name)
        )
        data_df = raw_df.where("record_no > 0")
        records_df = data_df.join(
            F.broadcast(files_df) if self._few_files else files_df, "file"
        )

        width = max(
            (c.place + 1 for c in self._columns if c.file_name == file_name), default=1
        )
        malformed = (F.col("record_cells") != F.col("header_cells")).alias("malformed")
        return _with_cells(records_df, width, self._separator).select(
            *file_columns,
            "record_no",
            "cells",
            malformed,
            "record_cells",
            "header_cells",
        )

    def rows(self, file_name: str, headers: Mapping[str, str]) -> DataFrame:
        """Return records with one string column per entry in ``headers`` (column name to header).

        Missing cells and null tokens become null. For duplicate headers, the first is used.
        """
        header_indices = F.transform(
            F.lit(list(headers.values())),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
        cells = (
            F.expr(f"get(cells, places[{index}])").alias(name)
            for index, name in enumerate(headers)
        )
        records_df = self.records(file_name, places=header_indices)
        mapped_df = records_df.select(
            "path", *self._carried, "record_no", *cells, "malformed"
        )
        return replace_null_tokens(mapped_df, headers)

    def first_overlong_records(self) -> DataFrame:
        """Return the first record per ``path`` that has more cells than the header, if any."""
        records_df = union_labelled(
            "file_name", {name: self.records(name) for name in self._lines}
        )
        detail = F.struct(
            F.col("record_no").alias("bad_record_no"), "record_cells", "header_cells"
        )
        overlong_by_path = records_df.where("record_cells > header_cells").groupBy(
            "path"
        )
        return overlong_by_path.agg(F.min(detail).alias("first")).select(
            "path", "first.*"
        )

    @cached_property
    def _columns(self) -> list[Row]:
        """Header ``name`` and highest index (``place``) per ``file_name``, for files with data."""
        headers_df = self._files.where("record_count > 0")
        names_df = headers_df.select(
            "file_name", F.posexplode("header").alias("place", "name")
        )
        return (
            names_df.groupBy("file_name", "name")
            .agg(F.max("place").alias("place"))
            .collect()
        )

    def _with_header(
        self, splits_df: DataFrame, spanning_header_files: set[str]
    ) -> DataFrame:
        """Return one row per file with its parsed header, reassembling headers that span splits."""
        files_df = splits_df.where("has_header").withColumn(
            "line", F.decode("first_record", self._encoding)
        )
        if spanning_header_files:
            spanning_df = union_all(map(self._crossing_records, spanning_header_files))
            headers_df = spanning_df.where("record_no = 0").select(
                "file", F.col("line").alias("whole")
            )
            files_df = files_df.join(headers_df, "file", "left")
            files_df = materialize(
                files_df.withColumn("line", F.coalesce("whole", "line"))
            )
        header = F.transform(_extract_raw_cells(self._separator), clean_header).alias(
            "header"
        )
        return files_df.select("file", "path", "file_name", header, "record_count")

    def _whole_records(self, file_name: str) -> DataFrame:
        raw_df = self._cut(file_name, self._splits[file_name], whole=True)
        return raw_df.select(
            "file", "record_no", F.decode("text", self._encoding).alias("line")
        )

    def _crossing_records(self, file_name: str) -> DataFrame:
        splits = self._splits[file_name]
        spanned = {
            key: split
            for key, split in splits.items()
            if split.begins_inside or split.runs_on
        }
        fragment = F.struct("split", F.decode("text", self._encoding).alias("line"))
        line = F.array_join(F.sort_array(F.collect_list(fragment))["line"], "\n").alias(
            "line"
        )
        return (
            self._cut(file_name, spanned, whole=False)
            .groupBy("file", "record_no")
            .agg(line)
        )

    def _cut(
        self, file_name: str, splits: Mapping[tuple[int, int], Split], whole: bool
    ) -> DataFrame:
        if not splits:
            return self._spark.createDataFrame([], RECORD_SCHEMA).limit(0)
        splits_bc = self._spark.sparkContext.broadcast(splits)
        separator = ord(self._separator)

        def extract_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return extract_records(batches, separator, splits_bc.value, whole)

        lines_df = pinned(
            self._lines[file_name], {split.task for split in splits.values()}
        )
        return lines_df.mapInArrow(extract_partition, RECORD_SCHEMA)


def _file_hash(path_column: str) -> Column:
    return F.xxhash64(path_column).alias("file")


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines without their line endings, tagging each with its task, file and split."""
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(path)) for path in paths
    ]
    value = F.col("value")
    size = F.octet_length("value")
    content = F.substring(
        value.cast("binary"), 1, size - value.endswith("\r").cast("int")
    )
    return spark.read.text(escaped_paths, lineSep="\n").select(
        F.spark_partition_id().alias("task"),
        _file_hash("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        content.alias("line"),
    )


def _is_odd(count: Column) -> Column:
    return count.bitwiseAND(1) == 1


def _propagate_split_state(summaries_df: DataFrame) -> DataFrame:
    """Derive each split's quote state and record offset, and drop unreadable files.

    A split preserves the in-quotes state, toggles it or resets it to a fixed value, so only the
    toggles since the last reset matter.
    """
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens = F.col("open_from_outside")
    stays_open = F.col("open_from_inside")
    reset_offset = F.when(opens == stays_open, F.col("flips") + opens.cast("int"))
    last_reset_offset = F.zeroifnull(
        F.last(reset_offset, ignorenulls=True).over(preceding_window)
    )
    ends_in_quotes = F.when(F.col("begins_inside"), stays_open).otherwise(opens)
    return (
        summaries_df.withColumn(
            "flips", F.count_if(opens & ~stays_open).over(preceding_window)
        )
        .withColumn("begins_inside", _is_odd(F.col("flips") + last_reset_offset))
        .withColumn(
            "started",
            F.expr("if(begins_inside, started_if_inside, started_if_outside)"),
        )
        .withColumns(
            {
                "records_before": F.zeroifnull(F.sum("started").over(preceding_window)),
                "record_count": F.sum("started").over(file_window) - 1,
                "runs_on": ends_in_quotes
                & (F.col("split") < F.max("split").over(file_window)),
                "cut_off": _is_odd(F.sum("quotes").over(file_window)),
            }
        )
        .where("record_count >= 0 AND NOT cut_off")
        .withColumn("has_header", F.expr("records_before = 0 AND started > 0"))
        .withColumn("header_runs_on", F.expr("has_header AND started = 1 AND runs_on"))
        .withColumn("first_record", F.expr("if(has_header, first_record, NULL)"))
    )


def _extract_raw_cells(separator: str) -> Column:
    """Split the ``line`` column into raw cells, preserving quotes."""
    escaped_sep = re.escape(separator)
    cell_pattern = (
        f'((?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{escaped_sep}]*+){escaped_sep}'
    )
    return F.regexp_extract_all(F.concat("line", F.lit(separator)), F.lit(cell_pattern))


def _unquote(cell: Column) -> Column:
    inner, rest = (
        F.regexp_extract(cell, rf'(?s)\A(?:"({_QUOTED_CONTENT_PATTERN})")?(.*)', n)
        for n in (1, 2)
    )
    return F.when(
        ~cell.isin("", '""'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
    )


def _with_cells(records_df: DataFrame, width: int, separator: str) -> DataFrame:
    """Parse each ``line`` into its first ``width`` ``cells`` and a ``record_cells`` count.

    Lines are padded so that valid records from every file have ``width`` cells and Spark's parser
    flags the rest as corrupt. The parser cannot count a corrupt record's cells, and it keeps the
    quotes in a cell with text after the closing quote. Those records, and any that might exceed its
    column limit, fall back to slower regex parsing.
    """
    names = [f"cell_{index}" for index in range(width)]
    schema = ", ".join(f"{name} string" for name in (*names, "flaw"))
    options = {
        "sep": separator,
        "escape": '"',
        "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
        "columnNameOfCorruptRecord": "flaw",
    }
    padded = F.concat("line", F.repeat(F.lit(separator), width - F.col("header_cells")))
    parsed = F.when(
        F.octet_length("line") < _PARSER_MAX_COLUMNS - width,
        F.from_csv(padded, schema, options),
    )
    quote_checks = ", ".join(f"startswith(parsed.{name}, '\"')" for name in names)
    needs_fallback = F.expr(
        f"greatest(parsed IS NULL, parsed.flaw IS NOT NULL, {quote_checks})"
    )
    regex_cells = F.when(
        needs_fallback, F.transform(_extract_raw_cells(separator), _unquote)
    )

    padded_cells = F.concat(
        "by_pattern", F.array_repeat(F.lit(None).cast("string"), width)
    )
    cells = F.coalesce(
        F.slice(padded_cells, 1, width), F.array(*(f"parsed.{n}" for n in names))
    )
    cell_count = F.coalesce(F.array_size("by_pattern"), "header_cells")
    parsed_df = records_df.withColumn("parsed", parsed).withColumn(
        "by_pattern", regex_cells
    )
    return parsed_df.withColumns({"cells": cells, "record_cells": cell_count})
