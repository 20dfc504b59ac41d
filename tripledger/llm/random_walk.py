"""Locality-sensitive hashing for the edit distance between sequences of 64-bit symbols.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol and advances by a random bit that depends only on the step and that
symbol. Walks over similar sequences diverge at an edit and quickly resynchronise, so a small edit
distance maps to a small Hamming distance. Sampling a few coordinates of the embedding then gives
a hash key on which similar sequences are likely to collide.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

_NUM_TRIALS = 500
_WALKS_PER_ATTEMPT = 8
_CELLS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class RandomWalks:
    """Parameters of independent random walks, with one column per walk and one row per step.

    ``coins`` are odd multipliers; the top bit of their product with a symbol decides whether the
    walk advances. ``samples`` are odd at the coordinates included in a walk's key, else zero.
    """

    coins: np.ndarray
    samples: np.ndarray

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one LSH key per walk for each row of ``windows``."""
        batch_size = max(_CELLS_PER_BATCH // self.coins.shape[1], 1)
        batches = [
            self._keys(windows[i : i + batch_size])
            for i in range(0, len(windows), batch_size)
        ]
        return np.vstack(batches)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        # Wrap around at the end of the window. Padding would make all fast walks look alike.
        tiled = np.tile(windows, 2)
        row_offsets = np.arange(len(tiled)) * tiled.shape[1]
        positions = np.repeat(row_offsets[:, None], self.coins.shape[1], axis=1)
        keys = np.zeros(positions.shape, np.uint64)
        for step_multipliers, key_multipliers in zip(self.coins, self.samples):
            symbols = tiled.take(positions)
            keys += symbols * key_multipliers
            positions += ((symbols * step_multipliers) >> 63).view(np.int64)
        return keys


def calibrate_walks(
    width: int, num_edits: int, num_samples: int, recall: float
) -> RandomWalks:
    """Generate walks with ``num_samples`` sampled coordinates each until ``recall`` is reached.

    Recall is measured on random sequences of ``width`` symbols, each against a copy with
    ``num_edits`` random insertions, deletions and substitutions. Equal sequences always share keys.
    """
    rng = np.random.default_rng([width, num_edits, num_samples])
    originals = _generate_symbols(rng, (_NUM_TRIALS, width))
    edited = np.array(
        [_generate_edited_window(rng, row, num_edits) for row in originals], np.uint64
    )
    num_steps = 2 * width
    step_multipliers = []
    key_multipliers = []
    while not step_multipliers or len(originals) > (1 - recall) * _NUM_TRIALS:
        shape = (num_steps, _WALKS_PER_ATTEMPT if num_edits else 1)
        sample_mask = rng.random(shape).argsort(axis=0) < (
            num_samples if num_edits else num_steps
        )
        walks = RandomWalks(
            _generate_symbols(rng, shape) | 1,
            (_generate_symbols(rng, shape) | 1) * sample_mask,
        )
        unmatched = (walks.keys(originals) != walks.keys(edited)).all(axis=1)
        originals, edited = originals[unmatched], edited[unmatched]
        step_multipliers.append(walks.coins)
        key_multipliers.append(walks.samples)
    return RandomWalks(np.hstack(step_multipliers), np.hstack(key_multipliers))


def find_closest_passage(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Uses the bit-parallel algorithm of Myers (1999), which stores one column of the distance
    matrix as two bitmasks of its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _generate_symbols(
    rng: np.random.Generator, shape: int | tuple[int, int]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64)


def _generate_edited_window(
    rng: np.random.Generator, original: np.ndarray, num_edits: int
) -> list[int]:
    """Return a randomly edited copy of ``original``, padded or truncated to the same width."""
    edited = original.tolist()
    edit_types = rng.integers(3, size=num_edits).tolist()
    relative_positions = rng.random(num_edits).tolist()
    for edit_type, relative_pos, symbol in zip(
        edit_types, relative_positions, _generate_symbols(rng, num_edits).tolist()
    ):
        index = int(relative_pos * len(edited))
        edited[index : index + 1] = ([], [symbol], [symbol, edited[index]])[edit_type]
    return (edited + _generate_symbols(rng, num_edits).tolist())[: len(original)]
