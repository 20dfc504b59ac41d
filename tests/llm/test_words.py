from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from tripledger.llm.arrays import iter_chunk_slices
from tripledger.llm.words import TokenizedTexts

TEXTS = st.lists(
    st.none() | st.text("aaaaab\x00é😀 \n\x0b\x1c", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_split_on_whitespace_and_hash_without_collisions(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    words = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert [
        words[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == list(map(words_of, texts))
    assert (
        len(set(words))
        == len(set(tokenized.hashes))
        == len(set(zip(words, tokenized.hashes)))
    )


def test_hashes_depend_on_every_byte_and_on_word_order():
    variants = [f"{'x' * i}y{'x' * (99 - i)}" for i in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes)) == 100
    assert (
        len(
            set(
                TokenizedTexts(pa.array(["a b c", "b a c", "a c b"])).window_hashes(3)[
                    ::3
                ]
            )
        )
        == 3
    )


def test_chunks_cover_each_row_once_and_isolate_oversized_text():
    texts = pa.array([None, *["short"] * 600, "x" * 2_000_000, "short"])
    chunks = list(iter_chunk_slices(texts))
    assert np.concatenate([np.arange(603)[chunk] for chunk in chunks]).tolist() == list(
        range(603)
    )
    assert slice(601, 602) in chunks
