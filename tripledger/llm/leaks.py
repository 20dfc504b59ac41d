"""Benchmark contamination detection: find exact and fuzzy matches of benchmark items in a corpus.

Each item-sized window of a document is embedded using random walks and looked up in an index of
item keys (see ``random_walk``). Candidate matches are then verified by exact edit distance. The
benchmark is broadcast, so the documents are not shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.arrays import enumerate_runs, offsets, is_run_start, to_strings
from tripledger.llm.random_walk import find_closest_passage, calibrate_walks
from tripledger.llm.words import TokenizedTexts
from tripledger.llm.workers import model_udf
from tripledger.runtime import materialize

_LEAK_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), ("edits", pa.int32()), ("end_word", pa.int32())]
)
_LEAKS_SCHEMA = "array<struct<item_id: long, edits: int, end_word: int>>"
_WINDOW_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold, target recall and broadcast size for leak detection.

    An item has leaked if its word-level edit distance (insertions, deletions and substitutions) to
    a passage is at most ``edit_rate`` times its word count. Case and punctuation are ignored. Exact
    matches are always found, and matches at the maximum distance with probability ``recall``.

    A benchmark with more than ``part_bytes`` of text is split into chunks of about that size to
    bound the broadcast size. Each chunk takes one pass over the corpus.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    part_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate < 0.5 and 0 < self.recall < 1):
            raise ValueError("edit_rate must lie in [0, 0.5) and recall in (0, 1)")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per ``docs`` row and benchmark item (``item_id``, ``text``) it contains.

    The output has ``doc_id``, ``item_id``, the minimum edit distance ``edits``, and ``end_word``,
    the number of words up to the end of the first passage found at that distance. Texts and items
    that are null or have no words never match. Null ids are passed through, duplicate items count
    once, and other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    leak_dfs = (
        texts.select("doc_id", F.inline(leaks))
        for leaks in _iter_leak_columns(benchmark, config)
    )
    return reduce(DataFrame.union, leak_dfs)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_leaks`` match, preserving all columns."""
    rows = docs.select(F.struct("*").alias("row"))
    for chunk_idx, leaks in enumerate(
        _iter_leak_columns(benchmark, config, "row.text")
    ):
        # Materialize between passes so a task does not hold all benchmark chunks at once.
        rows = (materialize(rows) if chunk_idx else rows).filter(F.size(leaks) == 0)
    return rows.select("row.*")


def _iter_leak_columns(
    benchmark: DataFrame, config: LeakSearchConfig, text_col: str = "text"
) -> Iterator[Column]:
    """Yield one column per benchmark chunk, listing that chunk's matches in ``text_col``."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_chunks = math.ceil(total_bytes / config.part_bytes)
    for i in range(num_chunks):
        in_chunk = F.isnotnull("text") & (
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == i
        )
        index = _ItemIndex(items.filter(in_chunk).toArrow(), config)
        yield model_udf(benchmark.sparkSession, index, _ItemIndex.leaks, _LEAKS_SCHEMA)(
            text_col
        )


class _SizeClass:
    """Key index for items with the same maximum edit distance, and therefore similar lengths."""

    def __init__(
        self, words: TokenizedTexts, items: np.ndarray, max_edits: int, recall: float
    ) -> None:
        self.edits = max_edits
        self.width = int(words.counts[items].min())
        # More items require longer keys to limit collisions.
        key_length = 2 + math.ceil(math.log(len(items) + 1, 32))
        self._walks = calibrate_walks(self.width, max_edits, key_length, recall)
        keys = self._walks.keys(
            words.hashes[words.bounds[items, None] + np.arange(self.width)]
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._items = items[order // keys.shape[1]].astype(np.int32)

    def candidates(
        self, words: TokenizedTexts, bigram_cumsum: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (item index, window start) pairs whose item and window share a key.

        Each edit changes at most two word bigrams. Windows with too few benchmark bigrams
        therefore cannot match and are pruned before embedding.
        """
        num_bigrams = self.width - 1
        min_hits = self.width - 1 - 2 * self.edits
        padded = np.pad(bigram_cumsum, (0, num_bigrams), "edge")
        starts = np.flatnonzero(padded[num_bigrams:-1] - bigram_cumsum[:-1] >= min_hits)
        ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
        eligible = (
            padded[np.minimum(starts + num_bigrams, ends - 1)] - padded[starts]
            >= min_hits
        )
        starts, ends = starts[eligible], ends[eligible]

        batch_size = max(_WINDOW_WORDS_PER_BATCH // self.width, 1)
        for offset in range(0, len(starts), batch_size):
            positions = starts[offset : offset + batch_size, None] + np.arange(
                self.width
            )
            in_text = positions < ends[offset : offset + batch_size, None]
            item, window = self._sharing_a_key(
                words.hashes.take(positions, mode="clip") * in_text
            )
            yield np.column_stack([item, starts[offset + window]])

    def _sharing_a_key(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and ``windows`` row index of every key match."""
        keys = self._walks.keys(windows)
        left = np.searchsorted(self._keys, keys)
        is_match = self._keys.take(left, mode="clip") == keys
        left = left[is_match]
        right = np.searchsorted(self._keys, keys[is_match], "right")
        match_idx, run_offset = enumerate_runs(right - left)
        return (
            self._items[left[match_idx] + run_offset],
            np.nonzero(is_match)[0][match_idx],
        )


class _ItemIndex:
    """Search index over one chunk of benchmark items."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        words = _tokenize_normalized(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._edits = np.floor(words.counts * config.edit_rate + 1e-9).astype(int)
        nonempty = np.flatnonzero(words.counts)
        self._classes = [
            _SizeClass(
                words, nonempty[self._edits[nonempty] == edits], edits, config.recall
            )
            for edits in np.unique(self._edits[nonempty]).tolist()
        ]
        slot_bits = len(words.hashes).bit_length() + 5
        self._slot_shift = 64 - slot_bits
        self._known_pairs = np.zeros(1 << slot_bits, bool)
        self._known_pairs[self._pair_slots(words)] = True

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        words = _tokenize_normalized(texts)
        best_matches: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)
        for text_idx, item, start, stop in self._stretches(words):
            pattern = self._hashes[self._bounds[item] : self._bounds[item + 1]]
            edits, end = find_closest_passage(
                pattern.tolist(), words.hashes[start:stop].tolist()
            )
            if edits <= self._edits[item]:
                match = (edits, start + end - int(words.bounds[text_idx]))
                best_matches[text_idx][item] = min(
                    best_matches[text_idx].get(item, match), match
                )
        rows = (
            [
                (self._ids[item], *match)
                for item, match in best_matches[text_idx].items()
            ]
            for text_idx in range(len(texts))
        )
        return pa.array(rows, pa.list_(_LEAK_ARROW_TYPE))

    def _stretches(self, words: TokenizedTexts) -> list[list[int]]:
        """Merge nearby candidate windows into padded (text, item, start, stop) word ranges."""
        bigram_cumsum = offsets(self._known_pairs[self._pair_slots(words)]).astype(
            np.int32
        )
        candidates = [
            rows
            for group in self._classes
            for rows in group.candidates(words, bigram_cumsum)
        ]
        item, start = np.unique(
            np.vstack([np.empty((0, 2), int), *candidates]), axis=0
        ).T
        text_idx = np.searchsorted(words.bounds, start, "right") - 1
        max_len = np.diff(self._bounds)[item] + self._edits[item]
        is_range_start = is_run_start(item, text_idx) | (
            np.diff(start, prepend=0) > max_len
        )
        first = np.flatnonzero(is_range_start)
        last = np.flatnonzero(np.roll(is_range_start, -1))
        text_idx, item, padding = (
            text_idx[first],
            item[first],
            2 * self._edits[item[first]],
        )
        range_starts = np.maximum(start[first] - padding, words.bounds[text_idx])
        range_stops = np.minimum(
            start[last] + max_len[last] + padding, words.bounds[text_idx + 1]
        )
        return np.column_stack([text_idx, item, range_starts, range_stops]).tolist()

    def _pair_slots(self, words: TokenizedTexts) -> np.ndarray:
        return (words.window_hashes(2) >> self._slot_shift).view(np.int64)


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    casefolded = pa.array(
        [text.casefold().encode() for text in to_strings(texts)], pa.binary()
    )
    return TokenizedTexts(casefolded, _is_alphanumeric_byte)


def _is_alphanumeric_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the alphanumeric bytes in case-folded UTF-8.

    All non-ASCII characters count as alphanumeric except Latin-1 symbols and general punctuation.
    """
    is_alnum = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    symbol_starts = np.flatnonzero(data == 0xC2)
    punctuation_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    is_alnum[symbol_starts[:, None] + np.arange(2)] = False
    is_alnum[punctuation_starts[:, None] + np.arange(3)] = False
    return is_alnum
