"""Byte-level BPE encoding and decoding, as column functions that require no shuffle."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tripledger.llm.arrays import to_list_array, offsets, to_strings
from tripledger.llm.transducer import BoundedCache, MergeTransducer, Utf8StreamDecoder
from tripledger.llm.workers import model_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern of the public 50k vocabularies; each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges of the letters and digits added after Unicode 16. tiktoken splits them as
# symbols, whereas the ``regex`` module may already classify them as letters or digits.
_POST_UNICODE_16_RANGES = """
    558-558 58B-58C 88F-88F C5C-C5C CDC-CDC 208F-208F 209D-209F A7CE-A7CF A7D2-A7D2 A7D4-A7D4
    A7DD-A7DD A7E2-A7E2 A7F1-A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE
    11B0A-11B0A 11DB0-11DDB 11DE0-11DE9 11DF1-11DF1 1246F-1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168-1B168 1D6A6-1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
    1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E-2B81E 2CEA2-2CEAD
    323B0-33479 3D000-3FC3F
""".split()
_POST_UNICODE_16_PATTERN = "[{}]".format(
    "".join(
        "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
        for hex_range in _POST_UNICODE_16_RANGES
    )
)

MAX_TOKENS = 1 << 20
_PIECE_CACHE_SIZE = 340_000
_IDS_PER_CHUNK = 4_096
_REPLACEMENT_BYTES = "�".encode()


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if not all(0 <= rank < MAX_TOKENS for rank in ranks.values()):
            raise ValueError(f"ranks must lie between 0 and {MAX_TOKENS}")
        self.ranks, self.pattern = dict(ranks), pattern

    def __reduce__(self) -> tuple:
        """Exclude cached properties when pickling for the executors."""
        return type(self), (self.ranks, self.pattern)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one Base64 token and rank per line, by default from ``$TOKENIZER_DIR``.

        Executors do not need the file.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def _packed_ids(self) -> BoundedCache:
        """Cache of packed token ids per piece, built lazily in the process that uses it."""
        transducer = MergeTransducer(self.ranks)
        return BoundedCache(
            lambda piece: array("i", transducer.encode(piece.encode())).tobytes(),
            _PIECE_CACHE_SIZE,
        )

    @cached_property
    def _tokens(self) -> np.ndarray:
        """Lookup table from token id to bytes; the last entry is the fallback for unknown ids."""
        tokens = np.full(max(self.ranks.values()) + 2, _REPLACEMENT_BYTES, object)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return tokens

    def encode(self, texts: pa.Array) -> pa.ListArray:
        has_post_unicode_16 = pc.match_substring_regex(
            texts, _POST_UNICODE_16_PATTERN
        ).to_pylist()
        pretokenized = map(
            partial(_pretokenize, regex.compile(self.pattern)),
            to_strings(texts),
            has_post_unicode_16,
        )
        packed = [
            b"".join(map(self._packed_ids.__getitem__, pieces))
            for pieces in pretokenized
        ]
        row_offsets = offsets([len(ids) // 4 for ids in packed])
        return to_list_array(row_offsets, np.frombuffer(b"".join(packed), np.int32))

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode chunks of ids incrementally, yielding each character as soon as it is complete."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._tokens) - 1
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64).clip(-1, unknown_id)
            yield decoder.feed(b"".join(self._tokens[ids].tolist()))
        yield decoder.close()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        def decode_row(ids: np.ndarray) -> str:
            starts = range(0, len(ids), _IDS_PER_CHUNK)
            return "".join(
                self.stream(ids[start : start + _IDS_PER_CHUNK] for start in starts)
            )

        split_offsets = offsets(id_lists.value_lengths().fill_null(0).to_numpy())[1:-1]
        all_ids = id_lists.flatten().fill_null(-1).to_numpy()
        return pa.array(map(decode_row, np.split(all_ids, split_offsets)), pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def encode(spark: SparkSession, vocabulary: Vocabulary, text: Column | str) -> Column:
    """Encode a text column as token ids, without truncation or special tokens.

    Null or empty text yields an empty array. Rows are encoded independently, so duplicate rows get
    identical ids and other columns have no effect.
    """
    return model_udf(spark, vocabulary, Vocabulary.encode, "array<int>")(text)


def decode(
    spark: SparkSession, vocabulary: Vocabulary, token_ids: Column | str
) -> Column:
    """Decode token ids to text. Null becomes empty; unknown ids and invalid UTF-8 become U+FFFD."""
    return model_udf(spark, vocabulary, Vocabulary.decode, "string")(token_ids)


def round_trip(
    spark: SparkSession, vocabulary: Vocabulary, text: Column | str
) -> Column:
    """Encode and decode in one pass, returning a struct of ``token_ids`` and ``decoded``."""
    result_type = "struct<token_ids: array<int>, decoded: string>"
    return model_udf(spark, vocabulary, Vocabulary.round_trip, result_type)(text)


def _pretokenize(pattern: regex.Pattern, text: str, has_newer: bool) -> list[str]:
    """Return the matches of ``pattern`` in ``text``, using Unicode 16 character classes."""
    if has_newer:
        masked_text = regex.sub(
            _POST_UNICODE_16_PATTERN, "\N{REPLACEMENT CHARACTER}", text
        )
        return [
            text[match.start() : match.end()] for match in pattern.finditer(masked_text)
        ]
    # Avoid the default behaviour of releasing and reacquiring the GIL for every match.
    return pattern.findall(text, concurrent=False)
