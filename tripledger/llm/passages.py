"""Exact passage deduplication across a corpus, using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences give every residue.
For any two occurrences of a passage, there is therefore an offset of less than one period at which
both word positions are in the cover (Burkhardt and Kärkkäinen, 2003). So only the short *anchors*
that start at cover positions are hashed and shuffled. Repeated anchors are then extended to the
full windows that contain them, and only those windows are compared.

Occurrences are never joined pairwise. They are deduplicated by hash, keeping the earliest, within
each batch before the shuffle and incrementally after it, so a passage that appears in most
documents needs no more memory than any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripledger.llm.arrays import iter_chunk_slices, offsets, is_run_start, mix64
from tripledger.llm.words import TokenizedTexts
from tripledger.runtime import prepare_workers, get_shuffle_partitions

# Perfect difference sets keyed by period. Each difference occurs once, so these covers are minimal.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would often match by chance and be extended unnecessarily.
_MIN_ANCHOR_WORDS = 8
_TEXT_BYTES_PER_BUCKET = 32 << 20
_PACKED_SCHEMA = "bucket int, planes binary"
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "i8"), ("check", "i8"), ("doc", "i8"), ("start", "i4")]
)


class _Occurrences(NamedTuple):
    """Word n-gram occurrences: hash (``key`` and ``check``), document id and start position."""

    key: np.ndarray
    check: np.ndarray
    doc: np.ndarray
    start: np.ndarray

    def take(self, rows: np.ndarray) -> _Occurrences:
        return _Occurrences(*(column[rows] for column in self))


@dataclass(frozen=True)
class _WindowProcessor:
    """Sliding-window operations on batches of ``doc_id``, ``text`` and a ``starts`` word bitmap."""

    width: int
    period: int

    def anchors(self, batch: pa.RecordBatch) -> _Occurrences:
        words = TokenizedTexts(batch["text"])
        anchor_length = self.width - self.period + 1
        text_idx, start = words.windows(anchor_length)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            start % self.period
        ]
        text_idx = text_idx[in_cover]
        start = start[in_cover]
        keys = words.window_hashes(anchor_length)[words.bounds[text_idx] + start].view(
            np.int64
        )
        ids = batch["doc_id"].to_numpy()[text_idx]
        return _Occurrences(keys, np.zeros_like(keys), ids, start.astype(np.int32))

    def extensions(self, batch: pa.RecordBatch) -> _Occurrences:
        """Return the full windows that contain a marked anchor."""
        words = TokenizedTexts(batch["text"])
        anchor_prefix_sums = offsets(
            _build_start_mask(words, batch["starts"], self.width - self.period + 1)
        )
        text_idx, start = words.windows(self.width)
        word_idx = words.bounds[text_idx] + start
        has_anchor = (
            anchor_prefix_sums[word_idx + self.period] > anchor_prefix_sums[word_idx]
        )
        key, check = (
            words.window_hashes(self.width, seed)[word_idx[has_anchor]]
            for seed in (1, 2)
        )
        ids = batch["doc_id"].to_numpy()[text_idx[has_anchor]]
        start = start[has_anchor].astype(np.int32)
        return _Occurrences(key.view(np.int64), check.view(np.int64), ids, start)

    def cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Remove the words in the marked windows, along with their trailing whitespace."""
        words = TokenizedTexts(batch["text"])
        start_prefix_sums = offsets(
            _build_start_mask(words, batch["starts"], self.width)
        )
        earliest_start = np.maximum(np.arange(len(words.starts)) - self.width + 1, 0)
        is_removed = start_prefix_sums[1:] > start_prefix_sums[earliest_start]
        n_removed = np.diff(offsets(is_removed)[words.bounds])

        texts = batch["text"].cast(pa.binary()).to_pylist()
        for row in np.flatnonzero(n_removed):
            word_slice = slice(*words.bounds[row : row + 2])
            text = np.frombuffer(texts[row], np.uint8)
            lengths = np.diff(
                words.starts[word_slice] - words.text_starts[row],
                prepend=0,
                append=len(text),
            )
            texts[row] = text[
                np.repeat(np.append(True, ~is_removed[word_slice]), lengths)
            ].tobytes()
        columns = [
            batch["doc_id"],
            pa.array(texts, pa.binary()),
            words.counts,
            n_removed,
        ]
        return pa.record_batch(columns, ["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Text is split on ASCII whitespace without normalization, and windows are compared by a 128-bit
    hash. Occurrences are ordered by ``doc_id``, then by position within the document.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` and ``n_removed`` for every row, and
    ignores other columns. Null, empty and short texts are unchanged. Rows with a null id are
    excluded from matching and pass through unchanged. Rows that share an id are not treated as
    duplicates of each other, and have the same positions removed.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    prepare_workers(spark)
    max_period = max(window - _MIN_ANCHOR_WORDS + 1, 1)
    processor = _WindowProcessor(
        window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = num_partitions * max(
        math.ceil(total_bytes / num_partitions / _TEXT_BYTES_PER_BUCKET), 1
    )

    # Both joins use an identical left side so that Spark shuffles the texts only once.
    anchor_starts = _find_repeats(
        texts, processor.anchors, num_buckets, with_first=True
    )
    anchored = texts.join(anchor_starts.hint("shuffle_hash"), "doc_id", "left")
    duplicate_starts = _find_repeats(
        anchored, processor.extensions, num_buckets, with_first=False
    )
    marked = texts.join(duplicate_starts.hint("shuffle_hash"), "doc_id", "left")

    def remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            processor.cut(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )

    result = marked.mapInArrow(
        remove_passages, "doc_id long, text binary, n_words long, n_removed long"
    )
    return result.withColumn("text", F.col("text").cast("string"))


def _find_repeats(
    docs: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], _Occurrences],
    num_buckets: int,
    *,
    with_first: bool,
) -> DataFrame:
    """Return a ``starts`` bitmap per ``doc_id`` marking occurrences that repeat an earlier one.

    ``with_first`` also marks the earliest occurrence of each repeated hash. Occurrences are packed
    and shuffled twice: by hash, then by document. Repeats found within a batch are already final,
    and pass through the first shuffle with a negative bucket number. That number maps to the same
    partition as their hash, so a retried task with different batch boundaries still sends every
    occurrence to the same partition.
    """

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, map(pa.RecordBatch.drop_null, batches)):
            occurrences = _concat_occurrences(
                [
                    extract_occurrences(batch[chunk])
                    for chunk in iter_chunk_slices(batch["text"])
                ]
            )
            earliest, repeats = _deduplicate_occurrences(occurrences, with_first)
            yield _pack_occurrences(earliest, (earliest.key >> 16) % num_buckets)
            yield _pack_occurrences(
                _strip_hashes(repeats), (repeats.key >> 16) % num_buckets - num_buckets
            )

    def reduce_bucket(
        bucket: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen = []
        for occurrences in map(_unpack_occurrences, batches):
            if bucket[0].as_py() >= 0:
                earliest, occurrences = _deduplicate_occurrences(
                    _concat_occurrences([*seen, occurrences]), with_first
                )
                seen = [earliest]
            yield _pack_occurrences(
                _strip_hashes(occurrences),
                _assign_buckets(occurrences.doc, num_buckets),
            )

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        # Hash partitioning would give some tasks several buckets and others none.
        return packed.repartitionById(
            get_shuffle_partitions(docs.sparkSession), "bucket"
        ).groupBy("bucket")

    repeats = group_by_bucket(
        docs.mapInArrow(combine_batches, _PACKED_SCHEMA)
    ).applyInArrow(reduce_bucket, _PACKED_SCHEMA)
    return group_by_bucket(repeats).applyInArrow(
        _build_start_bitmaps, "doc_id long, starts binary"
    )


def _deduplicate_occurrences(
    occurrences: _Occurrences, with_first: bool
) -> tuple[_Occurrences, _Occurrences]:
    """Return the earliest occurrence of each hash, and the repeats (see ``_find_repeats``)."""
    order = np.argsort(occurrences.key)
    is_key_start = is_run_start(occurrences.key[order])
    is_unique = is_key_start & np.append(is_key_start[1:], True)
    candidates = occurrences.take(order[~is_unique])
    candidates = candidates.take(np.lexsort(candidates[::-1]))
    candidates = candidates.take(is_run_start(*candidates))
    is_first = is_run_start(candidates.key, candidates.check)
    is_repeat = ~is_first | (with_first & ~np.append(is_first[1:], True))
    return _concat_occurrences(
        [occurrences.take(order[is_unique]), candidates.take(is_first)]
    ), candidates.take(is_repeat)


def _concat_occurrences(parts: list[_Occurrences]) -> _Occurrences:
    return _Occurrences(*map(np.concatenate, zip(*parts)))


def _strip_hashes(occurrences: _Occurrences) -> _Occurrences:
    """Zero out the hashes, which do not compress."""
    return occurrences._replace(
        key=np.zeros_like(occurrences.key), check=np.zeros_like(occurrences.key)
    )


def _assign_buckets(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64)).view(np.int64) % num_buckets


def _pack_occurrences(
    occurrences: _Occurrences, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialize one row per bucket as byte planes: every first byte, every second byte, and so on.

    In this layout the high bytes of ids and positions form long runs, which the shuffle compresses.
    """
    order = np.argsort(bucket_ids, kind="stable")
    run_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    byte_matrix = np.hstack(
        [column[:, None].view(np.uint8) for column in occurrences.take(order)]
    )
    planes = pa.array(
        [part.T.tobytes() for part in np.split(byte_matrix, run_starts)[1:]],
        pa.binary(),
    )
    return pa.record_batch(
        [bucket_ids[order[run_starts]].astype(np.int32), planes], ["bucket", "planes"]
    )


def _unpack_occurrences(batch: pa.RecordBatch) -> _Occurrences:
    rows = (np.frombuffer(row, np.uint8) for row in batch["planes"].to_pylist())
    planes = np.hstack([row.reshape(_OCCURRENCE_DTYPE.itemsize, -1) for row in rows])
    records = np.ascontiguousarray(planes.T).view(_OCCURRENCE_DTYPE)[:, 0]
    return _Occurrences(*(records[name].copy() for name in _Occurrences._fields))


def _build_start_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a bitmap of start positions, one bit per word, for each document with occurrences."""
    doc_ids, starts = map(
        np.concatenate, zip(*(_unpack_occurrences(batch)[2:] for batch in batches))
    )
    order = np.argsort(doc_ids)
    run_starts = np.flatnonzero(is_run_start(doc_ids[order]))
    bitmaps = [
        np.packbits(np.bincount(positions)).tobytes()
        for positions in np.split(starts[order], run_starts[1:])
    ]
    yield pa.record_batch([doc_ids[order[run_starts]], bitmaps], ["doc_id", "starts"])


def _build_start_mask(
    words: TokenizedTexts, starts: pa.Array, length: int
) -> np.ndarray:
    """Return a mask of the words marked in ``starts`` that begin a full ``length``-word window."""
    mask = np.zeros(len(words.starts), bool)
    for bitmap, offset, num_windows in zip(
        starts.to_pylist(), words.bounds, words.counts - length + 1
    ):
        if bitmap and num_windows > 0:
            packed = np.frombuffer(bitmap, np.uint8)
            mask[offset : offset + num_windows] = np.unpackbits(
                packed, count=num_windows
            )
    return mask
