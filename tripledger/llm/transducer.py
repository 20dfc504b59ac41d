"""State machines used by ``tokens`` for BPE encoding and incremental UTF-8 decoding."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping

_BYTES = [bytes([value]) for value in range(256)]
_MAX_TRANSITIONS = 690_000


class BoundedCache(dict):
    """A cache that calls ``compute`` on a miss and evicts all entries when it is full."""

    def __init__(self, compute: Callable, capacity: float = math.inf) -> None:
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class MergeTransducer:
    """Byte-pair encoding as a finite-state transducer that reads every byte once.

    A token sequence is the encoding of its bytes if and only if no merge crosses the boundary of
    two adjacent tokens (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA",
    2024). This defines a non-deterministic automaton over the possible starts of the current token.
    Its deterministic form tracks all candidates at once and emits their common token prefix, so a
    state consists of the few pending bytes, whose number is bounded by the vocabulary. The state
    space is very large, so states are built lazily as the input reaches them.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._merges = BoundedCache(self._compile_merges)
        self._last_token = BoundedCache(self._find_last_token, _MAX_TRANSITIONS)
        self._transitions = BoundedCache(self._determinise, _MAX_TRANSITIONS)

    def feed(self, state: bytes, data: bytes) -> tuple[list[int], bytes]:
        """Consume ``data`` from ``state`` (initially empty); return emitted ids and new state."""
        ids = []
        start = 0
        buffer = state + data
        transitions = self._transitions
        for end in range(len(state) + 1, len(buffer) + 1):
            if stable_length := transitions[buffer[start:end]]:
                ids += self.flush(buffer[start : start + stable_length])
                start += stable_length
        return ids, buffer[start:]

    def flush(self, state: bytes) -> list[int]:
        """Return the ids to emit if the input ends in ``state``."""
        ids = []
        while state:
            token = self._last_token[state]
            ids.append(self._ranks[token])
            state = state[: -len(token)]
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Encode ``piece``. An exact vocabulary match is one token even if no merge produces it."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, state = self.feed(b"", piece)
        return ids + self.flush(state)

    def _determinise(self, buffer: bytes) -> int:
        """Return the length of the ``buffer`` prefix whose encoding later input cannot change."""
        candidate_starts = {
            start
            for start in range(len(buffer) + 1)
            if buffer[start:] in self._unfinished
        }
        while len(candidate_starts) > 1 and 0 not in candidate_starts:
            max_start = max(candidate_starts)
            candidate_starts.remove(max_start)
            candidate_starts.add(max_start - len(self._last_token[buffer[:max_start]]))
        return min(candidate_starts)

    def _find_last_token(self, buffer: bytes) -> bytes:
        """Return the unique suffix token of ``buffer`` that can follow the encoding of the rest."""
        for start in range(len(buffer) - 1):
            token = buffer[start:]
            if token in self._ranks and (merges := self._merges[token]):
                if start == 0 or self._stay_apart(
                    self._last_token[buffer[:start]], token
                ):
                    return merges[-1][1]
        return _BYTES[buffer[-1]]

    def _compile_merges(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return the merge steps that build ``token``, as (next merge rank, first part, last part).

        The list is empty if merging the token's bytes does not produce it.
        """
        parts = [_BYTES[byte] for byte in token]
        merge_steps = []
        while len(parts) > 1:
            pairs = enumerate(zip(parts, parts[1:]))
            rank, index = min(
                (self._ranks.get(a + b, math.inf), index) for index, (a, b) in pairs
            )
            if rank == math.inf:
                return []
            merge_steps.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*merge_steps, (math.inf, token, token)]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether both tokens are fully merged before any merge across their boundary."""
        left_steps = iter(self._merges[left])
        right_steps = iter(self._merges[right])
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self._ranks.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_suffix = next(left_steps)
            else:
                right_rank, right_prefix, _ = next(right_steps)


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder for arbitrary byte chunks, since a token may end mid-character.

    An incomplete trailing character is buffered between calls. Invalid bytes become U+FFFD.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Consume ``chunk`` and return the characters it completes."""
        data = self._held + chunk
        # UTF-8 is self-synchronising: the decoder state depends only on the last three bytes.
        num_pending = num_missing = 0
        for byte in data[-3:]:
            if 0xC2 <= byte <= 0xF4:
                num_pending = 1
                num_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and num_missing > 1:
                num_pending = num_pending + 1
                num_missing = num_missing - 1
            else:
                num_pending = num_missing = 0
        complete, self._held = (
            data[: len(data) - num_pending],
            data[len(data) - num_pending :],
        )
        return complete.decode(errors="replace")

    def close(self) -> str:
        """Flush and decode any buffered bytes at the end of the input."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
