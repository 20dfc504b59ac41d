"""Test skew-resistant operators against simple reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, groupby, product

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_sorted_rows
from tripledger.operators import columns, ordered
from tripledger.operators.joins import find_hot_keys, salted_join
from tripledger.operators.quantiles import cumulative_counts, quantile
from tripledger.operators.ranking import dedup_first
from tripledger.operators.spelling import group_by_single_edit


def test_projections(spark):
    df = create_df(spark, "`a.b` string, c string", [("1", None)])
    assert columns.select_existing_columns(df, ["c", "x", "a.b"]).columns == [
        "c",
        "a.b",
    ]
    with pytest.raises(ValueError, match="x, y"):
        columns.select_required_columns(df, ["c", "y", "x"])
    assert collect_sorted_rows(columns.resolve_column(df, "c", ["x", "a.b"]), "c") == [
        ("1",)
    ]
    assert collect_sorted_rows(
        columns.resolve_column(df, "x", ["c"], default="0"), "x"
    ) == [("0",)]


def test_null_tokens_require_exact_match(spark):
    df = create_df(
        spark, "c string", [("NA",), (" NA",), ("Null",), ("",), ("it's\\",)]
    )
    assert collect_sorted_rows(columns.replace_null_tokens(df, ["c"]).dropna()) == [
        (" NA",),
        ("Null",),
        ("it's\\",),
    ]
    assert columns.replace_null_tokens(df, ["c"], ["it's\\"]).dropna().count() == 4


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedup_keeps_first_row_regardless_of_partitioning(spark, partitions):
    df = spark.range(100).select(
        (99 - F.col("id")).alias("arrival"), F.expr("id < 30 AS key")
    )
    deduplicated = dedup_first(df.repartition(partitions), ["key"], ["arrival"])
    assert collect_sorted_rows(deduplicated) == [(0, False), (70, True)]


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, of which a third have key 7 and a sixth have a null key."""
    key = "CASE WHEN id < 20000 THEN 7 WHEN id >= 30000 THEN id DIV 3 END AS key"
    return spark.range(60_000).selectExpr("id", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark, "key int, label string", [(7, "a"), (7, "b"), (15_000, "c"), (None, "d")]
    )
    salted = salted_join(skewed, lookup_df, ["key"], how, spread_by="id")
    assert Counter(salted.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("hot", [None, {}])
def test_salted_join_uses_extra_join_keys_with_or_without_hot_keys(spark, skewed, hot):
    skewed_df = skewed.withColumn("kind", F.col("id") % 10_000)
    lookup_df = create_df(spark, "key long, kind long", [(7, 1), (15_000, 5_001)])
    joined = salted_join(
        skewed_df, lookup_df, ["key"], spread_by="id", hot=hot, also_on=["kind"]
    )
    assert collect_sorted_rows(joined, "id") == [(1,), (10_001,), (45_001,)]


def test_salted_join_balances_partitions(skewed, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    assert len(find_hot_keys(skewed, ["key"])) == 2
    joined = salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], "left", spread_by="id"
    )
    row_counts = Counter(
        partition
        for partition, _ in joined.select(F.spark_partition_id(), "count").collect()
    )
    assert max(row_counts.values()) < 60_000 / 4


def test_salted_join_rejects_join_types_that_preserve_replicated_side(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full", spread_by="id")


def test_range_buckets_are_balanced_despite_gaps_and_outliers(spark):
    position = F.expr(
        "CASE WHEN id < 10 THEN id * 1e17 WHEN id < 20000 THEN id ELSE id * id END"
    )
    sizes = (
        ordered.with_range_bucket(spark.range(60_000), position)
        .groupBy(ordered.RANGE_BUCKET)
        .count()
    )
    assert max(size for _, size in sizes.collect()) < 60_000 / 16


def test_running_total_and_surrogate_key(spark):
    rng = random.Random(1)
    ids = sorted(
        {-(2**63), 2**63 - 2, 2**63 - 1, *(rng.randrange(10**6) for _ in range(500))}
    )
    values = [
        rng.choice([None, Decimal(rng.randrange(-500, 10**15)) / 100]) for _ in ids
    ]
    df = create_df(
        spark, "id bigint, value decimal(18,2)", zip(ids, values)
    ).repartition(5)

    totals = ordered.running_total(df, "total", F.col("value"), "id")
    assert collect_sorted_rows(totals, "id", "total") == list(
        zip(ids, accumulate(v or 0 for v in values))
    )
    assert collect_sorted_rows(
        ordered.with_surrogate_key(df, "key", "id"), "key", "id"
    ) == list(enumerate(ids, 1))


def test_ties_share_rank_unless_tiebreaker_is_given(spark):
    rng = random.Random(2)
    rows = [(f"{n:03}", rng.choice([0, rng.randrange(-20, 20)])) for n in range(200)]
    df = create_df(spark, "name string, score int", rows)
    expected_ranks = [
        (name, 1 + sum(other > score for _, other in rows)) for name, score in rows
    ]
    assert (
        collect_sorted_rows(ordered.with_rank(df, "rank", "score"), "name", "rank")
        == expected_ranks
    )

    expected_order = [
        name for name, _ in sorted(rows, key=lambda row: (-row[1], row[0]))
    ]
    with_tiebreaker = ordered.with_rank(df, "rank", "score", ["name"])
    assert collect_sorted_rows(with_tiebreaker, "rank", "name") == list(
        enumerate(expected_order, 1)
    )


def test_version_history_across_range_buckets(spark):
    rng = random.Random(3)
    # Three hot keys whose values change often, rarely and never; the other keys have few rows.
    change_rates = {"busy": 0.8, "calm": 0.03, "still": 0.0}
    current_values, rows = {}, []
    for position in range(1500):
        key = rng.choice([*change_rates, f"rare{rng.randrange(150)}"])
        if rng.random() < change_rates.get(key, 0.5):
            current_values[key] = rng.choice([None, 1, 2])
        rows.append((key, position, current_values.get(key), rng.randrange(1000)))

    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        ends = [run[0][3] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, *run[0][2:], ends[n], len(run)) for n, run in enumerate(runs)
        ]
    df = create_df(spark, "key string, place bigint, value int, stamp int", rows)
    assert (
        collect_sorted_rows(
            ordered.build_version_history(df, "key", "place", ["value"], "stamp")
        )
        == expected
    )


def test_exact_quantiles(spark):
    rng = random.Random(4)
    sizes = {"one": 1, "two": 2, "twenty": 20, None: 37, "hot": 2000}
    groups = {
        g: sorted(rng.randrange(-5, 30) ** 3 for _ in range(n))
        for g, n in sizes.items()
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    percentiles = (1, 50, 95, 100)

    counts = cumulative_counts(
        create_df(spark, "name string, value int", rows), ["name"], "value"
    )
    actual = counts.groupBy("name").agg(
        F.array(*(quantile("value", p) for p in percentiles))
    )
    assert dict(actual.collect()) == {
        group: [values[math.ceil(p * len(values) / 100) - 1] for p in percentiles]
        for group, values in groups.items()
    }


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_single_edit_groups_match_pairs_at_edit_distance_one(spark):
    texts = ["".join(letters) for n in range(4) for letters in product("ab𝒜", repeat=n)]
    texts += ["x" * 3000, "x" * 2999 + "y"]
    rows = [
        (group, text) for group in (None, "g") for text in texts[:: 2 if group else 1]
    ]

    members_by_key = defaultdict(set)
    edit_groups = group_by_single_edit(
        create_df(spark, "grp string, text string", rows), "grp", "text"
    )
    for group, text, edit_key in edit_groups.collect():
        members_by_key[edit_key].add((group, text))
    actual_pairs = {
        frozenset(pair)
        for members in members_by_key.values()
        for pair in combinations(members, 2)
    }
    assert actual_pairs == {
        frozenset((a, b))
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    }
