"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit the chunk size so that intermediate arrays fit in the CPU cache.
_CHUNK_LENGTH = 1 << 19
_CHUNK_ROWS = 256


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices that divide a string or list array into chunks without splitting values."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    row_offsets = offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_length = (
            int(
                np.searchsorted(
                    row_offsets, row_offsets[start] + _CHUNK_LENGTH, "right"
                )
            )
            - 1
        )
        stop = min(max(stop_by_length, start + 1), start + _CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def to_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given lengths, plus the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return run_indices, np.arange(len(run_indices)) - offsets(lengths)[run_indices]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def to_list_array(
    list_offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array with elements ``values[list_offsets[i]:list_offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively, so that each input bit affects all output bits."""
    # The finalizer of SplitMix64 (Steele, Lea and Flood, 2014).
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers that are deterministic across machines."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)
