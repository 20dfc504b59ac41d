"""Vectorised word tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm.arrays import (
    enumerate_runs,
    generate_odd_multipliers,
    offsets,
    mix64,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def not_white_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across texts. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` to
    ``bounds[t + 1]``. In ``data``, that text starts at ``text_starts[t]`` and is space-terminated.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white_space,
    ) -> None:
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.text_starts = offsets(pc.binary_length(space_terminated).to_numpy())
        self.data = np.frombuffer(
            space_terminated.buffers()[2], np.uint8, self.text_starts[-1]
        )
        word_boundaries = np.flatnonzero(
            np.diff(is_word_byte(self.data), prepend=False)
        )
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(blocks) + remaining_bytes.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        run_indices, block_indices = enumerate_runs(extra_block_counts)
        word_indices = long_words[run_indices]
        byte_offsets = 8 * (block_indices + 1)
        extra_hashes = hash_blocks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, offsets(extra_block_counts)[:-1]
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset of each ``width``-word window within one text."""
        return enumerate_runs(np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash the ``width``-word window starting at each word, ignoring text boundaries."""
        return window_hashes(self.hashes, width, seed)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash ``hashes[i:i + width]`` for every ``i``; the trailing windows are shorter."""
    combined = np.zeros(len(hashes), np.uint64)
    for offset, multiplier in enumerate(
        generate_odd_multipliers(min(width, len(hashes)), seed)
    ):
        combined[: len(hashes) - offset] += hashes[offset:] * multiplier
    return combined
