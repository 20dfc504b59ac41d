"""CSV record boundary detection, run inside the task that reads each file split.

Both passes of ``delimited.CsvScan`` consume batches of ``task``, ``file``, ``split`` and ``line``,
in which each split's lines are contiguous and in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "file": pa.int64(),
        "split": pa.int64(),
        "quotes": pa.int64(),
        "started_if_outside": pa.int64(),
        "started_if_inside": pa.int64(),
        "open_from_outside": pa.bool_(),
        "open_from_inside": pa.bool_(),
        "first_record": pa.binary(),
    }
)
RECORD_SCHEMA = "file bigint, split bigint, record_no bigint, text binary"


class Split(NamedTuple):
    """Parser state for a split. ``runs_on`` means its last record continues in a later split."""

    task: int
    begins_inside: bool
    runs_on: bool
    records_before: int


class _LineBatch:
    """A batch of consecutive lines with the quote state at each line boundary.

    Only odd-length runs of quotes affect the state. Where a cell could start, a run toggles it.
    Anywhere else the run closes the open cell or is literal text, so the state resets to unquoted.
    """

    def __init__(self, lines: pa.Array, separator: int) -> None:
        terminated_lines = pc.binary_join_element_wise(
            lines.cast(pa.binary()), b"", b"\n"
        )
        self._content = terminated_lines.buffers()[2]
        self._borders = np.frombuffer(
            terminated_lines.buffers()[1], np.int32, len(lines) + 1
        )
        self.filled = np.diff(self._borders) > 1

        data = np.frombuffer(self._content, np.uint8, self._borders[-1])
        starts, ends = (
            np.flatnonzero(np.diff(data == ord('"'), prepend=False)).reshape(-1, 2).T
        )
        self.quotes = int((ends - starts).sum())
        odd_runs = starts[(ends - starts) & 1 == 1]
        prev_bytes = data[odd_runs - 1]
        resets = np.append(
            0, np.flatnonzero((prev_bytes != separator) & (prev_bytes != ord("\n"))) + 1
        )
        runs_before = np.searchsorted(odd_runs, self._borders)
        last_reset = resets[np.searchsorted(resets, runs_before, "right") - 1]
        self._flipped = (runs_before - last_reset) & 1 == 1
        self._unsettled = last_reset == 0

    def inside(self, starts_in_quotes: bool) -> np.ndarray:
        return self._flipped ^ (self._unsettled & starts_in_quotes)

    def between(self, boundaries: np.ndarray | list[int]) -> pa.Array:
        """Return the bytes between consecutive ``boundaries``, with every line ending in LF."""
        offsets = pa.py_buffer(self._borders[boundaries])
        return pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, [None, offsets, self._content]
        )

    def text(self, start: int, stop: int) -> bytes:
        return self.between([start, stop])[0].as_py()


def summarize(
    batches: Iterable[pa.RecordBatch], separator: int
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with one ``SPLIT_SUMMARY_SCHEMA`` row per split.

    Each row covers both possible initial states: outside and inside a quoted cell.
    """
    summaries = []
    for split_key, line_batches in _splits(batches, separator):
        quote_count, record_counts, is_open, first_record = 0, [0, 0], [False, True], []
        for lines in line_batches:
            quote_count += lines.quotes
            for i, in_quotes in enumerate([lines.inside(state) for state in is_open]):
                starts = lines.filled & ~in_quotes[:-1]
                if i == 0 and record_counts[0] <= 1:
                    indices = np.flatnonzero(
                        (record_counts[0] + starts.cumsum() == 1)
                        & (starts | in_quotes[:-1])
                    )
                    first_record += (
                        [lines.text(indices[0], indices[-1] + 1)]
                        if len(indices)
                        else []
                    )
                record_counts[i], is_open[i] = record_counts[i] + int(
                    starts.sum()
                ), bool(in_quotes[-1])
        values = (
            *split_key,
            quote_count,
            *record_counts,
            *is_open,
            b"".join(first_record)[:-1],
        )
        summaries.append(dict(zip(SPLIT_SUMMARY_SCHEMA.names, values)))
    yield pa.RecordBatch.from_pylist(summaries, SPLIT_SUMMARY_SCHEMA)


def extract_records(
    batches: Iterable[pa.RecordBatch],
    separator: int,
    splits: Mapping[tuple[int, int], Split],
    whole: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield ``RECORD_SCHEMA`` batches for the given ``splits``.

    If ``whole`` is true, emit the records contained in a single split. Otherwise emit the fragments
    of records that span splits.
    """
    for (_, *split_key), line_batches in _splits(batches, separator):
        split = splits.get(tuple(split_key))
        for first_record_no, records, is_whole in (
            _cut(line_batches, split) if split else ()
        ):
            if is_whole == whole and len(records):
                record_numbers = np.arange(
                    first_record_no, first_record_no + len(records)
                )
                columns = [
                    *(np.full(len(records), value) for value in split_key),
                    record_numbers,
                ]
                names = ["file", "split", "record_no", "text"]
                yield pa.record_batch(
                    [*columns, pc.binary_slice(records, 0, -1)], names
                )


def _cut(
    line_batches: Iterator[_LineBatch], split: Split
) -> Iterator[tuple[int, pa.Array, bool]]:
    in_quotes = split.begins_inside
    record_no = split.records_before - 1
    fragments, started_in_split = [], not in_quotes
    for lines in line_batches:
        boundaries = np.flatnonzero(~lines.inside(in_quotes))
        if not len(boundaries):
            fragments.append(lines.text(0, -1))
            continue
        if in_quotes:
            assembled = b"".join([*fragments, lines.text(0, boundaries[0])])
            yield record_no, pa.array([assembled]), started_in_split
        records = lines.between(boundaries).filter(lines.filled[boundaries[:-1]])
        yield record_no + 1, records, True
        fragments = [lines.text(boundaries[-1], -1)]
        started_in_split = True
        in_quotes = bool(fragments[0])
        record_no += len(records) + in_quotes
    if in_quotes:
        text = b"".join(fragments)
        # Close an unterminated quoted cell at the end of the file.
        text = text if split.runs_on else text[:-1] + b'"\n'
        yield record_no, pa.array([text]), started_in_split and not split.runs_on


def _splits(
    batches: Iterable[pa.RecordBatch], separator: int
) -> Iterator[tuple[tuple[int, ...], Iterator[_LineBatch]]]:
    def slice_by_split() -> Iterator[tuple[tuple[int, ...], pa.Array]]:
        for batch in filter(len, batches):
            keys = np.stack(
                [batch[name].to_numpy() for name in ("task", "file", "split")]
            )
            boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[:, start].tolist()), batch["line"][start:stop]

    for split_key, slices in groupby(slice_by_split(), itemgetter(0)):
        yield split_key, (_LineBatch(lines, separator) for _, lines in slices)
