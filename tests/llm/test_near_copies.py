"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    corpus,
    apply_random_edits,
    generate_words,
    words_of,
)
from tripledger.llm.components import compute_connected_components
from tripledger.llm.minhash import MinHash
from tripledger.llm.near_copies import drop_near_duplicates, group_near_duplicates


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        min_id, max_id = sorted((component_ids[src], component_ids[dst]))
        component_ids = {
            node: min_id if component_id == max_id else component_id
            for node, component_id in component_ids.items()
        }
    return component_ids


def brute_force_near_duplicates(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    group_ids = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in shingles
    )


@pytest.mark.parametrize("block_load", [4_000, 500_000])
def test_groups_match_brute_force_near_similarity_threshold(spark, block_load):
    rng = random.Random(3)
    large_group_base, chain_words, shared_prefix = (
        generate_words(rng, 120),
        generate_words(rng, 150),
        generate_words(rng, 70),
    )
    texts = [
        apply_random_edits(rng, large_group_base, rng.randrange(7)) for _ in range(200)
    ]
    texts += [chain_words := apply_random_edits(rng, chain_words, 3) for _ in range(40)]
    texts += [
        shared_prefix + generate_words(rng, rng.randrange(4, 30)) for _ in range(80)
    ]
    for base in (generate_words(rng, rng.randrange(5, 80)) for _ in range(60)):
        texts += [base, apply_random_edits(rng, base, rng.randrange(3))]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))

    groups_df = group_near_duplicates(
        corpus(spark, rows), MinHash(shingle_words=4), block_load=block_load
    )
    expected = brute_force_near_duplicates(rows, 4)
    assert collect_sorted_rows(groups_df) == expected
    assert 100 < sum(is_kept for *_, is_kept in expected) < 300


def test_handles_edge_cases_and_exact_threshold(spark):
    long_doc_words = generate_words(random.Random(4), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é é  😀 𝒜\x85",
        "a b c d e f g h",
    ]
    texts += [
        "A b\tc d e f g h i",
        "a b c d e f g x",
        " ".join(long_doc_words),
        " ".join(long_doc_words[9:]),
    ]
    rows = list(enumerate(texts))
    docs = corpus(spark, [*rows, rows[4], (None, "one")])

    expected = brute_force_near_duplicates(rows, 5)
    assert (19, 5, 18, False) in expected
    assert collect_sorted_rows(group_near_duplicates(docs)) == [
        *sorted([*expected, expected[4]]),
        (None, 1, None, True),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        *((doc_id,) for doc_id, *_, is_kept in expected if is_kept),
        (None,),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("size", [9, 900])
def test_minhash_is_unbiased_and_retains_candidate_pairs_at_threshold(bits, size):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for trial in range(150):
        words = [f"{trial}-{i}" for i in range(size * 10 // 9)]
        pair = pa.array([" ".join(words[:size]), " ".join(words[-size:])])
        minima = minhash.minima(minhash.shingles(pair))
        bands = minhash.bands(minima)
        signatures = minhash.signatures(minima)
        assert (bands[0] == bands[1]).any()
        estimates += minhash.estimate(signatures[:1], signatures[1]).tolist()
    assert signatures[0].nbytes == 256 * bits // 8
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert min(estimates) >= minhash.lowest_estimate > 0.6


def test_connected_components_of_path_and_random_graphs(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *(rng.sample(range(100, 300), 2) for _ in range(120)),
    ]
    components_df = compute_connected_components(
        create_df(spark, "parent long, node long", map(sorted, edges))
    )
    expected = find_connected_components(range(300), edges)
    assert collect_sorted_rows(components_df) == [
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    ]
