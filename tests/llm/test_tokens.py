"""Byte-level BPE tests: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import os
import pickle
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, get_executed_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, sort_rows, generate_words
from tripledger.llm import queries, tokens
from tripledger.llm.tokens import SPLIT_PATTERN, Vocabulary
from tripledger.llm.transducer import BoundedCache, MergeTransducer, Utf8StreamDecoder

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder with the vocabulary files")
    return Vocabulary.load()


def build_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def wanted_ids(vocabulary):
    return build_reference_encoder(vocabulary.ranks)


@settings(deadline=None, max_examples=300)
@given(
    text=st.text(
        st.characters(max_codepoint=0x7FF) | st.sampled_from(" 'st\n 日本語😀")
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, wanted_ids, text):
    [result] = vocabulary.round_trip(pa.array([text])).to_pylist()
    assert result == {"token_ids": wanted_ids(text), "decoded": text}


def test_pre_tokenization_matches_tiktoken_across_code_points():
    # A character merges with the preceding "a" or "1" only if both are in the same pre-token.
    merged_tokens = [bytes([first, second]) for first in b"a1" for second in range(256)]
    ranks = SINGLE_BYTE_RANKS | {
        token: 256 + rank for rank, token in enumerate(merged_tokens)
    }
    vocabulary = Vocabulary(ranks)
    reference_encoder = build_reference_encoder(ranks)
    block_starts = [*range(0, 0xD800, 0x800), *range(0xE000, 0x40000, 0x800)]
    texts = [
        "".join(f"a{chr(cp)}1{chr(cp)}" for cp in range(n, n + 0x800))
        for n in block_starts
    ]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        hex(n)
        for n, text, ids in zip(block_starts, texts, actual)
        if ids != reference_encoder(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_for_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(merged_tokens)
    }
    transducer = MergeTransducer(ranks)
    reference_encoder = build_reference_encoder(ranks, ".+")
    for _ in range(200):
        piece = "".join(rng.choices("aab", k=rng.randint(1, 40)))
        assert transducer.encode(piece.encode()) == reference_encoder(piece)


@pytest.mark.parametrize("unit", [b"a", b"-", b"the", b"0123456789", "ÃÂ".encode()])
def test_lookahead_is_bounded_for_long_input(vocabulary, unit):
    transducer = MergeTransducer(vocabulary.ranks)
    state = b""
    max_lookahead = 0
    for byte in unit * 2_000:
        _, state = transducer.feed(state, bytes([byte]))
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead <= 2 * max(map(len, vocabulary.ranks))


def test_vocabulary_is_picklable_after_use():
    vocab = Vocabulary(SINGLE_BYTE_RANKS)
    texts = pa.array(["ab", None])
    assert vocab.encode(texts) == pickle.loads(pickle.dumps(vocab)).encode(texts)


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(lambda n: n**2, capacity=3)
    assert [cache[n] for n in range(10)] == [n**2 for n in range(10)]
    assert len(cache) <= 3


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join([*map(decoder.feed, chunks), decoder.close()])
    assert text == b"".join(chunks).decode(errors="replace")


def test_stream_emits_each_character_as_soon_as_complete():
    chunks = [[byte] for byte in "a😀".encode()]
    assert list(Vocabulary(SINGLE_BYTE_RANKS).stream(chunks)) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
    ]


def test_edge_case_rows_are_tokenized_without_shuffle(spark, vocabulary, wanted_ids):
    long_text = " ".join(generate_words(random.Random(1), 150_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "x" * 20_000, "<|endoftext|>"]),
        (None, "a"),
        (4, "one"),
    ]
    encoded_df = corpus(spark, rows).select(
        "doc_id", tokens.encode(spark, vocabulary, "text").alias("ids")
    )
    decoded_df = encoded_df.withColumn("text", tokens.decode(spark, vocabulary, "ids"))
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, wanted_ids(text or ""), text or "") for doc_id, text in rows
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert (
        corpus(spark, []).select(tokens.round_trip(spark, vocabulary, "text")).collect()
        == []
    )


def test_invalid_token_ids_decode_to_replacement_characters(spark):
    ids_df = create_df(
        spark, "ids array<int>", [[None], [[]], [[97, -1, None, 999, 0xC3]]]
    )
    decoded_df = ids_df.select(
        tokens.decode(spark, Vocabulary(SINGLE_BYTE_RANKS), "ids")
    )
    assert collect_sorted_rows(decoded_df) == [("",), ("",), ("a����",)]
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_query_returns_token_id_and_text_digests(
    spark, sample_data, wanted_ids
):
    def build_expected_row(doc_id, text):
        ids = wanted_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = collect_sorted_rows(
        queries.read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_data)) == [
        build_expected_row(*doc) for doc in docs
    ]
