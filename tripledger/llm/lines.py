"""Line-level deduplication across documents, backed by an incremental index.

The index is a log-structured merge tree of line hashes. Each batch of documents writes one sorted
run at level 0, and whenever a level is full its runs are compacted into one run at the next. Runs
are Parquet tables bucketed and sorted by hash, so Spark merge-joins them without a shuffle. The
number of runs grows logarithmically with the number of batches.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger.operators.joins import salted_join
from tripledger.runtime import (
    glob,
    materialize,
    read_buckets,
    scratch_path,
    get_shuffle_partitions,
    write_buckets,
)

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_INDEX_ENTRY_SCHEMA = "hash binary, documents bigint, keeper bigint"
_RUN_FOLDER_PATTERN = re.compile(
    r".*/batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-\w+"
)


@dataclass(frozen=True, order=True)
class IndexRun:
    """A sorted run of the index entries added by batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int
    folder: str = field(compare=False)


class LineIndex:
    """Index mapping each line hash to its document count and maximum document id.

    The index is persisted in ``folder`` and can be reopened by a later job with the same
    ``min_documents``. Runs are immutable and only visible once fully written, so an interrupted
    write leaves the index unchanged. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        fanout: int = 3,
    ) -> None:
        if fanout < 2:
            raise ValueError("compaction must merge at least two runs")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.min_documents = min_documents
        self.fanout = fanout
        self.runs: list[IndexRun] = []
        for run in sorted(
            self._complete_runs(), key=lambda run: (run.first, -run.last)
        ):
            if not self.runs or run.first > self.runs[-1].last:
                self.runs.append(run)

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index the ``hash_lines`` output for documents that were not in any earlier batch.

        Batch ids must increase, and a batch that is already indexed is skipped. The batch is
        anti-joined against every run so only entries that can still affect the result are written:
        lines not yet known to be common, or lines with a new ``keeper`` (maximum document id).
        """
        if not self.runs or batch_id > self.runs[-1].last:
            entries = lines.groupBy("hash").agg(
                F.count_distinct("doc_id").alias("documents"),
                F.max("doc_id").alias("keeper"),
            )
            entries = entries.repartition(self._buckets(), "hash")
            for run in self.runs:
                known_common = self._common(self._read(run)).toDF(
                    "known_hash", "known_keeper"
                )
                is_redundant = F.expr("hash = known_hash AND keeper <= known_keeper")
                entries = entries.join(
                    known_common.hint("merge"), is_redundant, "left_anti"
                )
            self.runs.append(self._write(entries, batch_id, batch_id, level=0))
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return ``hash`` and ``keeper`` for lines seen in at least ``min_documents`` documents."""
        return self._common(self._merged(self.runs))

    def superseded_folders(self) -> list[str]:
        """List run folders replaced by compaction. They can be deleted once no job reads them."""
        return [
            run.folder for run in sorted(set(self._complete_runs()) - set(self.runs))
        ]

    def _common(self, entries: DataFrame) -> DataFrame:
        return entries.filter(F.col("documents") >= self.min_documents).select(
            "hash", "keeper"
        )

    def _compact(self) -> None:
        while len(tail_runs := self.runs[-self.fanout :]) == self.fanout:
            if tail_runs[0].level != tail_runs[-1].level:
                break
            merged = self._merged(tail_runs).repartition(self._buckets(), "hash")
            run = self._write(
                merged, tail_runs[0].first, tail_runs[-1].last, tail_runs[0].level + 1
            )
            self.runs[-self.fanout :] = [run]

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], _INDEX_ENTRY_SCHEMA)
        # Spark merges identically bucketed runs bucket by bucket, without a shuffle. Spark 4.1 also
        # plans this for bare columnar scans but then only concatenates them; the filter avoids that.
        entries = reduce(
            DataFrame.union, (self._read(run).filter("documents > 0") for run in runs)
        )
        agg_exprs = F.sum("documents").alias("documents"), F.max("keeper").alias(
            "keeper"
        )
        return entries.groupBy("hash").agg(*agg_exprs)

    def _buckets(self) -> int:
        return self.runs[0].buckets if self.runs else get_shuffle_partitions(self.spark)

    def _write(self, entries: DataFrame, first: int, last: int, level: int) -> IndexRun:
        name = f"batches-{first}-{last}-level-{level}-buckets-{self._buckets()}-{uuid.uuid4().hex}"
        run = IndexRun(first, last, level, self._buckets(), f"{self.folder}/{name}")
        write_buckets(entries, run.folder, ["hash"], run.buckets)
        return run

    def _read(self, run: IndexRun) -> DataFrame:
        return read_buckets(
            self.spark,
            StructType.fromDDL(_INDEX_ENTRY_SCHEMA),
            run.folder,
            ["hash"],
            run.buckets,
        )

    def _complete_runs(self) -> list[IndexRun]:
        matches = map(
            _RUN_FOLDER_PATTERN.match,
            glob(self.spark, self.folder, "batches-*/_SUCCESS"),
        )
        return [
            IndexRun(*map(int, match.groups()), match[0]) for match in matches if match
        ]


def is_long_line(line: Column, min_length: int = MIN_LENGTH) -> Column:
    """Check whether a trimmed line is long enough to be eligible for deduplication."""
    return F.length(F.btrim(line, F.lit(_WHITE_SPACE))) >= min_length


def hash_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``line_no`` and a 128-bit ``hash`` for each long line.

    Lines are normalized before hashing by trimming ASCII whitespace and lowercasing A to Z.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(*_identity(), "text")
    lines = texts.select("*", F.posexplode(_lines("text")).alias("line_no", "line"))
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    digest = F.unhex(F.md5(F.translate(trimmed, _UPPER_CASE, _UPPER_CASE.lower())))
    long_lines = lines.filter(is_long_line(F.col("line"), min_length))
    return long_lines.select("doc_id", "text_hash", "line_no", digest.alias("hash"))


def drop_common_lines_with_index(
    docs: DataFrame, lines: DataFrame, index: LineIndex
) -> DataFrame:
    """Like ``drop_common_lines``, given an existing ``index`` and ``hash_lines(docs)`` output."""
    common_lines = salted_join(
        lines, index.common_lines(), ["hash"], spread_by="doc_id"
    )
    lines_to_drop = (
        common_lines.filter("doc_id != keeper")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    keyed_docs = docs.select(*_identity(), F.struct("*").alias("row"))
    joined = keyed_docs.join(
        lines_to_drop.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
    )
    with_lines = joined.select("row", "dropped", _lines("row.text").alias("lines"))

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    updated_row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.isnull("dropped"), F.col("row.text")).otherwise(deduped_text),
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.zeroifnull(F.array_size("dropped")).cast("long"))
    )
    return with_lines.select(updated_row.alias("row")).select("row.*")


def drop_common_lines(
    docs: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
) -> DataFrame:
    """Deduplicate lines that occur in at least ``min_documents`` documents.

    Each such line is kept only in the document with the largest ``doc_id``. Texts are split on line
    feeds, and lines shorter than ``min_length`` characters after trimming are always kept. The
    corpus is hashed once and loaded into a new index in ``batches`` batches; the batch count does
    not affect the result.

    Returns every row with its remaining ``text``, the original line count ``n_lines``, and
    ``n_dropped``. Existing columns with those names are replaced and all others are preserved. A
    null or empty text counts as one empty line and is left unchanged. Rows that share an id count
    as one document, and rows with a null id are neither counted nor modified.
    """
    spark = docs.sparkSession
    lines = materialize(hash_lines(docs, min_length))
    index = LineIndex(spark, scratch_path(spark, "step-line-index"), min_documents)
    for batch_id in range(batches):
        index.add(
            batch_id,
            lines.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id),
        )
    return drop_common_lines_with_index(docs, lines, index)


def _identity() -> list[Column]:
    """Return the join keys that match lines to their rows, even if different texts share an id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _lines(text_col: str) -> Column:
    return F.split(F.coalesce(text_col, F.lit("")), "\n")
