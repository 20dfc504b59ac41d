from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.builders import create_df, get_executed_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, sort_rows
from tripledger.llm import queries
from tripledger.llm.shards import assign_shards, write_shards


def run_assign_shards(spark, rows, num_shards):
    df = create_df(spark, "key long, tie long, size long", rows)
    return assign_shards(
        df, num_shards, key=F.col("key"), tie_break=F.col("tie"), size=F.col("size")
    )


def assert_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    mean_size = sum(shard_sizes.values()) / num_shards
    tolerance = max(0.001 * mean_size, *(row.size for row in rows))
    assert set(shard_sizes) <= set(range(num_shards))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_balanced_key_ranges_despite_skew(spark):
    rng = random.Random(2)
    keys = [
        7 if rng.random() < 0.33 else rng.randrange(-(2**63), 2**63)
        for _ in range(6_000)
    ]
    keys += [-(2**63), 2**63 - 1]
    sharded_df = run_assign_shards(
        spark, [(key, n, rng.choice([1, 30, 900])) for n, key in enumerate(keys)], 12
    )
    rows = sorted(sharded_df.collect())
    assert len(rows) == len(keys)
    assert_balanced_and_contiguous(rows, 12)
    assert [(row.shard, row.slot) for row in rows] == sorted(
        (row.shard, row.slot) for row in rows
    )
    assert not any(
        node in get_executed_plan(sharded_df)
        for node in ("Python", "SinglePartition", "Join")
    )


def test_small_key_groups_are_not_split_across_shards(spark):
    rows = [(0, -1, 60), *((1 + n // 5, n, 10) for n in range(1_000))]
    sharded_rows = run_assign_shards(spark, rows, 7).collect()
    assert_balanced_and_contiguous(sharded_rows, 7)
    assert len({(row.key, row.shard) for row in sharded_rows}) == 201


def test_all_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 1_000_000]),
        *[(None, None), (4, "one")] * 40,
    ]
    docs_df = corpus(spark, rows)
    shard_kwargs = {
        "key": F.crc32("text"),
        "tie_break": F.col("doc_id"),
        "size": F.length("text"),
    }
    sharded_df = assign_shards(docs_df, 40, **shard_kwargs)
    assert sharded_df.columns == docs_df.columns
    assert len(set(collect_sorted_rows(sharded_df, "shard", "slot"))) == len(rows)

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == sort_rows(rows)
    assert assign_shards(docs_df.limit(0), 40, **shard_kwargs).collect() == []


def test_document_shards_query_computes_sizes_and_balances_shards(spark, sample_data):
    docs = collect_sorted_rows(
        queries.read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    rows = sorted(queries.document_shards(spark, sample_data).collect())
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in docs
    ]
    assert [row[:4] for row in rows] == expected
    assert_balanced_and_contiguous(rows, 40)
