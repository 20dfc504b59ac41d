"""b-bit MinHash (Li and König, 2010) for comparing documents within one ``near_copies`` task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm.arrays import generate_odd_multipliers, offsets, is_run_start, mix64
from tripledger.llm.words import TokenizedTexts, window_hashes


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and hashing for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A signature packs the low ``bits`` of the min-hashes from
    ``permutations`` hash functions. The LSH bands and the estimated-similarity cutoff for pruning
    candidates are each tuned to a false negative rate of at most ``miss_rate`` for pairs exactly at
    the threshold; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and bits must be positive, and threshold in (0, 1]"
            )
        if self.permutations < 64 or self.permutations % 64:
            raise ValueError("permutations must be a multiple of 64")

    @cached_property
    def band_rows(self) -> int:
        """Maximum rows per band that satisfies ``miss_rate``, which minimizes false positives."""

        def miss_prob(rows: int) -> float:
            return (1 - self.threshold**rows) ** (self.permutations // rows)

        allowed = (
            rows
            for rows in range(1, self.permutations)
            if miss_prob(rows) <= self.miss_rate
        )
        return max(allowed, default=1)

    @cached_property
    def lowest_estimate(self) -> float:
        """Cutoff on the estimate that prunes at most ``miss_rate`` of pairs at the threshold."""
        n = self.permutations
        p = self.threshold + (1 - self.threshold) * 0.5**self.bits
        log_factorials = [math.lgamma(count + 1) for count in range(n + 1)]

        def binomial_pmf(k: int) -> float:
            log_comb = log_factorials[n] - log_factorials[k] - log_factorials[n - k]
            return math.exp(
                log_comb + k * math.log(p) + (n - k) * math.log(max(1 - p, 1e-300))
            )

        min_matches = sum(
            cdf <= self.miss_rate for cdf in accumulate(map(binomial_pmf, range(n)))
        )
        return self._corrected(min_matches)

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes. A short text is one shingle."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        width = self.shingle_words
        hashes = words.window_hashes(width)
        shingle_sets = []
        for start, end in zip(words.bounds, words.bounds[1:]):
            if end - start >= width:
                sorted_hashes = np.sort(hashes[start : end - width + 1].view(np.int64))
                shingle_sets.append(sorted_hashes[is_run_start(sorted_hashes)])
            else:
                shingle_sets.append(
                    window_hashes(words.hashes[start:end], width)[:1].view(np.int64)
                )
        return shingle_sets

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per shingle set with its min-hash per hash function, mixed to 64 bits."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        multipliers = generate_odd_multipliers(self.permutations, seed=3)
        nonempty_minima = np.empty((self.permutations, len(starts)), np.uint32)
        for multiplier, row in zip(multipliers.astype(np.uint32), nonempty_minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        minima = np.zeros((len(shingle_sets), self.permutations), np.uint64)
        minima[sizes > 0] = nonempty_minima.T
        return mix64(minima + multipliers)

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band. Bands use distinct hash functions, so buckets differ."""
        num_bands = self.permutations // self.band_rows
        banded = minima[:, : num_bands * self.band_rows].reshape(
            len(minima), num_bands, -1
        )
        return banded.sum(axis=2).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the min-hashes into 64-bit words, lowest bit plane first."""
        planes = [(minima >> bit).astype(np.uint8) & 1 for bit in range(self.bits)]
        return np.packbits(np.hstack(planes), axis=1).view(np.int64)

    def estimate(self, signatures: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each signature to ``other`` using a popcount."""
        planes = (signatures ^ other).reshape(
            len(signatures), self.bits, self.permutations // 64
        )
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(planes, axis=1).view(np.uint64)
        )
        return self._corrected(self.permutations - mismatches.sum(axis=1))

    def _corrected(self, num_matches: int | np.ndarray) -> float | np.ndarray:
        """Convert a match count to a similarity, correcting for random low-bit collisions."""
        collision_prob = 0.5**self.bits
        return (num_matches / self.permutations - collision_prob) / (1 - collision_prob)


class Document(NamedTuple):
    """A hashed document. ``group`` identifies its connected component as known so far."""

    doc_id: int
    group: int
    buckets: np.ndarray
    signature: np.ndarray
    shingles: np.ndarray


class ComparisonBlock:
    """A bounded block of build-side documents, probed with one document at a time."""

    def __init__(self, minhash: MinHash, build_docs: list[Document]) -> None:
        self._scheme = minhash
        self._threshold = Fraction(str(minhash.threshold))
        ids, groups, buckets, signatures, shingle_sets = zip(*build_docs)
        self._ids = np.array(ids)
        self._groups = np.array(groups)
        self._buckets = np.stack(buckets)
        self._signatures = np.stack(signatures)
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._vocabulary, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._codes = np.split(codes, offsets(self._sizes)[1:-1])
        self._merged_into: dict[int, int] = {}

    def receive(self, probe: Document) -> None:
        """Merge the group of ``probe`` with the groups of its near-duplicates in this block.

        Candidates are filtered by LSH band, then estimated similarity, then exact similarity.
        """
        group = self._root(probe.group)
        is_candidate = self._groups != group
        if probe.doc_id in self._ids:
            # Build-side documents also probe their own block, so compare each pair only once.
            is_candidate &= self._ids < probe.doc_id
        rows = np.flatnonzero(is_candidate)
        rows = rows[(self._buckets[rows] == probe.buckets).any(axis=1)]
        estimates = self._scheme.estimate(self._signatures[rows], probe.signature)
        rows = rows[estimates >= self._scheme.lowest_estimate]
        if len(rows):
            connected = {
                group,
                *self._groups[rows[self._confirm(rows, probe.shingles)]].tolist(),
            }
            root, *merged_groups = sorted(connected)
            self._merged_into.update(dict.fromkeys(merged_groups, root))
            self._groups[np.isin(self._groups, merged_groups)] = root

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield a (group, root) edge for each group merged into one with a smaller id."""
        return ((group, self._root(group)) for group in self._merged_into)

    def _confirm(self, rows: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._vocabulary, shingles).clip(
            max=len(self._vocabulary) - 1
        )
        in_probe = np.zeros(len(self._vocabulary), bool)
        in_probe[positions[self._vocabulary[positions] == shingles]] = True
        codes = np.concatenate([self._codes[row] for row in rows.tolist()])
        overlap = np.add.reduceat(
            in_probe[codes], offsets(self._sizes[rows])[:-1], dtype=np.int64
        )
        union = self._sizes[rows] + len(shingles) - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _root(self, group: int) -> int:
        while group in self._merged_into:
            group = self._merged_into[group]
        return group
