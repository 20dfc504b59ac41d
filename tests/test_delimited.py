"""Tests for the CSV reader. All malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import get_executed_plan, collect_sorted_rows
from tripledger.sources.delimited import CsvScan
from tripledger.sources.landing import list_files


def create_csv_scan(spark, base_dir, files: dict[str, bytes], **dialect) -> CsvScan:
    for name, content in files.items():
        (base_dir / name).mkdir()
        (base_dir / name / "data.csv").write_bytes(content)
    return CsvScan(spark, list_files(spark, str(base_dir)), **dialect)


def test_columns_are_mapped_by_normalized_header(spark, tmp_path):
    files = {
        "1": b'\xef\xbb\xbf"a";" b\xa0";a\r\n"x;""y""\r\nz";"c:\\";second\r\n\r\nN/A; NA;\n',
        "2 [odd] %41{name}": b"\nb;c\n\xe7;1\nshort\n1;2;3",
    }
    df = create_csv_scan(spark, tmp_path, files).rows(
        "data.csv", {"first": "a", "second": "b"}
    )
    assert [row[1:] for row in collect_sorted_rows(df)] == [
        (1, 'x;"y"\nz', "c:\\", False),
        (2, None, " NA", False),
        (1, None, "ç", False),
        (2, None, "short", True),
        (3, None, "1", True),
    ]


def test_only_files_with_a_header_and_balanced_quotes_are_readable(spark, tmp_path):
    files = {
        "empty": b"",
        "blank": b"\xef\xbb\xbf\r\n",
        "cut": b'a\n1\n"2',
        "header": b'"a\nb";c',
    }
    scan = create_csv_scan(spark, tmp_path, files)
    assert collect_sorted_rows(scan.files, "header", "record_count") == [
        (["a\nb", "c"], 0)
    ]
    assert scan.records("data.csv").isEmpty()


@pytest.mark.parametrize("split_bytes", [9, 2**27])
def test_quote_in_unquoted_cell_is_literal(spark, tmp_path, settings, split_bytes):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    text = 'a;b\n5" disk;x\n1;"two\n;"\nmid;dle\n3" nail;y\nsay "hi";"\n"\n'
    expected = list(csv.reader(io.StringIO(text), delimiter=";"))[1:]
    scan = create_csv_scan(spark, tmp_path, {"sound": text.encode()})
    assert collect_sorted_rows(scan.records("data.csv"), "record_no", "cells") == list(
        enumerate(expected, 1)
    )


def parse_with_stdlib(text: str) -> list[tuple]:
    """Parse a three-column CSV into (record number, first three cells, cell count) tuples."""
    _, *records = filter(None, csv.reader(io.StringIO(text), delimiter=";"))
    padded = (
        ([cell or None for cell in [*cells, "", ""][:3]], len(cells))
        for cells in records
    )
    return [(record_no, *record) for record_no, record in enumerate(padded, start=1)]


@pytest.mark.parametrize("split_bytes", [160, 2**27])
def test_unescaped_quotes_next_to_multiline_cells(
    spark, tmp_path, settings, split_bytes
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rng = random.Random(1)
    bodies = [
        '1;"a\nb";5"\n2;x;3\n3;y;7"\n4;z;1',
        '1;tela 5";"a\nb"\n2;tela 7";3',
        '5" disk\n"open;end',
    ]
    for _ in range(6):
        body = "".join(
            rng.choices(["a", "b c", ";", ";", '"', ';"', '";', '""', "\n"], k=400)
        )
        bodies.append(body + 'x"' * (body.count('"') % 2) + "x")
    texts = [f"a;b;c\n{body}" for body in bodies]

    scan = create_csv_scan(
        spark, tmp_path, {str(n): text.encode() for n, text in enumerate(texts)}
    )
    actual = collect_sorted_rows(
        scan.records("data.csv"), "path", "record_no", "cells", "record_cells"
    )
    assert [row[1:] for row in actual] == [
        row for text in texts for row in parse_with_stdlib(text)
    ]


@pytest.mark.parametrize("split_bytes", [16, 2**27])
def test_header_is_parsed_across_input_splits(spark, tmp_path, settings, split_bytes):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    header = "a header\nof many\n\nlines\n" * 2 + "end"
    scan = create_csv_scan(
        spark, tmp_path, {"1": ("\r\n" * 20 + f'"{header}";b\n1;2').encode()}
    )
    assert collect_sorted_rows(scan.files, "header", "record_count") == [
        ([header, "b"], 1)
    ]
    assert collect_sorted_rows(
        scan.rows("data.csv", {"a": header, "b": "b"}), "a", "b"
    ) == [("1", "2")]


def test_scan_preserves_splits_without_materializing_or_shuffling_lines(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", 20_000)
    scan = create_csv_scan(spark, tmp_path, {"1": b"a;b\n" + b"some;payload\n" * 5_000})
    settings("spark.sql.files.maxPartitionBytes", 7_000)
    records_df = scan.records("data.csv")
    assert "Exchange hash" not in get_executed_plan(records_df)
    assert records_df.groupBy(F.spark_partition_id()).count().count() == 4
    assert records_df.select("record_no").distinct().count() == 5_000
    assert "payload" not in str(spark.read.parquet(*scan.files.inputFiles()).collect())


def test_custom_separator_and_encoding(spark, tmp_path):
    scan = create_csv_scan(
        spark, tmp_path, {"1": "é|b\n€;|2".encode()}, separator="|", encoding="UTF-8"
    )
    assert collect_sorted_rows(
        scan.rows("data.csv", {"e": "é", "b": "b"}), "e", "b"
    ) == [("€;", "2")]


def test_long_cells_and_very_wide_records(spark, tmp_path):
    text = 'word "quoted"\n' * 20_000
    content = 'a;b\n1;"' + text.replace('"', '""') + '"\n' + "2;" * 1_100_000
    df = create_csv_scan(spark, tmp_path, {"1": content.encode()}).rows(
        "data.csv", {"b": "b"}
    )
    assert collect_sorted_rows(df, "record_no", "b", "malformed") == [
        (1, text, False),
        (2, "2", True),
    ]


@pytest.mark.parametrize("split_bytes", [97, 2**27])
def test_round_trip_is_independent_of_split_boundaries(
    spark, tmp_path, settings, split_bytes
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    rng = random.Random(6)

    def generate_cell() -> str:
        return "".join(rng.choices('ab ;;""\n\n\\#\t\x00é', k=rng.randrange(7)))

    files, expected = {}, []
    for file_index, quoting in enumerate([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]):
        records = [
            [generate_cell() for _ in range(rng.choice([1, 3, 3, 3, 4]))]
            for _ in range(200)
        ]
        records[50][0] = "a record\nthat spans\n\nmany splits\n" * 20
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", quoting=quoting).writerows(
            [list("abc"), *records]
        )
        files[str(file_index)] = buffer.getvalue().encode("latin-1")
        expected += [
            (
                record_no,
                [cell or None for cell in [*record, "", ""][:3]],
                len(record) != 3,
            )
            for record_no, record in enumerate(records, start=1)
        ]
    records_df = create_csv_scan(spark, tmp_path, files).records("data.csv")
    assert [row[1:4] for row in collect_sorted_rows(records_df)] == expected
