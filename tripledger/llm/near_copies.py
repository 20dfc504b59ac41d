"""Near-duplicate document clustering using b-bit MinHash with exact verification.

Documents that share an LSH bucket in any band are candidates. A bucket may hold a large part of
the corpus, so its pairs are never enumerated. Instead:

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Compare each document with the leader (smallest id) of each of its buckets. This links most
   duplicates with work linear in their number.
3. In buckets that still hold several groups, compare members across groups in blocks of bounded
   size. No candidate is missed, and a bucket's largest group is never compared with itself.

Each comparison estimates similarity from the packed signatures, then verifies it on the full
shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.arrays import to_list_array, offsets, matrix_to_list_array
from tripledger.llm.components import compute_connected_components
from tripledger.llm.minhash import ComparisonBlock, Document, MinHash
from tripledger.llm.workers import model_udf
from tripledger.operators.joins import HotKeys, find_hot_keys, salted_join
from tripledger.runtime import materialize

# A document's load is its shingle count plus this fixed overhead for the rest of its row.
_PER_DOCUMENT_LOAD = 256
_LINKS_PER_BATCH = 10_000


def group_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), *, block_load: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each connected component of near
    duplicates is identified by its smallest id, and that document is kept. ``block_load`` is the
    approximate number of shingles a task holds in memory; it does not affect the result.

    Texts that are null or have no words have no shingles and match nothing. Rows with a null id are
    not compared: they have no component and are kept. Duplicate rows get identical results,
    different texts with the same id may merge their components, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile_udf = model_udf(
        docs.sparkSession,
        scheme,
        _compute_profiles,
        "n_shingles long, digest binary, buckets array<long>",
    )
    profiles = _materialize_doc_fields(texts, profile_udf("text"))
    is_eligible = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    unique_profiles = materialize(
        profiles.filter(is_eligible)
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    components = _with_group(
        unique_profiles,
        _find_duplicate_components(texts, unique_profiles, scheme, block_load),
    )
    component_by_digest = components.select(
        "digest", F.col("group").alias("component_id")
    )
    clustered = salted_join(
        profiles.filter(is_eligible),
        component_by_digest,
        ["digest"],
        spread_by="doc_id",
    )
    ineligible = profiles.filter(~is_eligible).withColumn(
        "component_id", F.col("doc_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return clustered.unionByName(ineligible).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates``, with all columns and one row per id."""
    keep_flags = (
        group_near_duplicates(docs, scheme)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
    )
    duplicates = keep_flags.filter("NOT kept").hint("shuffle_hash")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    retained = rows.filter("doc_id IS NOT NULL").join(duplicates, "doc_id", "left_anti")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    deduplicated = (
        retained.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _find_duplicate_components(
    texts: DataFrame, unique_profiles: DataFrame, scheme: MinHash, block_load: int
) -> DataFrame:
    """Map each duplicate ``node`` to the smallest id in its component, returned as ``parent``."""
    load = (F.col("n_shingles") + _PER_DOCUMENT_LOAD).alias("load")
    doc_buckets = unique_profiles.select(
        "doc_id", load, F.explode("buckets").alias("bucket")
    )
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        F.sum("load").alias("crowd"),
        F.count("*").alias("size"),
    )
    members = materialize(
        salted_join(
            doc_buckets,
            bucket_stats.filter("size > 1").drop("size"),
            ["bucket"],
            spread_by="doc_id",
        )
    )

    features_schema = "buckets array<long>, signature array<long>, shingles array<long>"
    features_udf = model_udf(
        texts.sparkSession, scheme, _compute_comparison_features, features_schema
    )
    candidate_ids = members.select("doc_id").distinct().hint("shuffle_hash")
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi")
    features = _materialize_doc_fields(candidate_texts, features_udf("text"))

    def find_edges(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
        return _compare_blocks(build_side, probe_side, features, scheme, block_load)

    by_leader = members.withColumns(
        {"group": F.col("doc_id"), "block": F.col("leader")}
    )
    leaders = by_leader.filter("doc_id = leader")
    initial_components = compute_connected_components(
        find_edges(leaders, by_leader.filter("doc_id != leader"))
    )

    hot_keys = find_hot_keys(members, ["bucket"])
    unresolved = materialize(
        _unsettled(_with_group(members, initial_components), hot_keys, block_load)
    )
    cross_group_edges = find_edges(
        unresolved.withColumnRenamed("home", "block"),
        _assign_probes_to_blocks(unresolved, hot_keys),
    )
    return compute_connected_components(initial_components.union(cross_group_edges))


def _materialize_doc_fields(texts: DataFrame, fields: Column) -> DataFrame:
    return materialize(texts.withColumn("fields", fields).select("doc_id", "fields.*"))


def _with_group(docs: DataFrame, components: DataFrame) -> DataFrame:
    joined = docs.join(components.toDF("doc_id", "group"), "doc_id", "left")
    return joined.withColumn("group", F.coalesce("group", "doc_id"))


def _unsettled(members: DataFrame, hot_keys: HotKeys, block_load: int) -> DataFrame:
    """Return the members of multi-group buckets, each assigned one build-side block as ``home``.

    A document is assigned to a sub-block of its largest bucket, which co-locates similar documents.
    Members of the bucket's largest group, flagged ``in_main``, get separate blocks from the rest.
    """
    group_loads = members.groupBy("bucket", "group").agg(F.sum("load").alias("load"))
    bucket_stats = group_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "group")).alias("main"), F.count("*").alias("groups")
    )
    rows = salted_join(
        members,
        bucket_stats.filter("groups > 1"),
        ["bucket"],
        spread_by="doc_id",
        hot=hot_keys,
    )
    rows = rows.select(
        "bucket",
        "doc_id",
        "group",
        "crowd",
        (F.col("group") == F.col("main.group")).alias("in_main"),
        (F.col("crowd") - F.col("main.load")).alias("strays"),
    )
    block = F.struct(
        "crowd",
        "bucket",
        "in_main",
        _assign_sub_block("crowd", block_load).alias("part"),
    )
    return rows.withColumn("home", F.max(block).over(Window.partitionBy("doc_id")))


def _assign_probes_to_blocks(unresolved: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return the blocks each document probes. In a pair, the smaller ``home`` is the probe side."""
    blocks = unresolved.groupBy("bucket", F.col("home").alias("block")).agg(
        F.bool_and("in_main").alias("all_main"),
        F.when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
    )
    allowed_in_main = F.when(F.col("all_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    probe_targets = blocks.withColumn("in_main", F.explode(allowed_in_main))
    joined = salted_join(
        unresolved,
        probe_targets,
        ["bucket"],
        spread_by="doc_id",
        hot=hot_keys,
        also_on=["in_main"],
    )
    probes = joined.filter("block >= home AND NOT only_group <=> group")
    return probes.withColumn("crowd", F.expr("if(all_main, strays, crowd)"))


def _assign_sub_block(load_col: str, block_load: int) -> Column:
    """Hash ``doc_id`` to a sub-block, splitting ``load_col`` into parts of about ``block_load``."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(load_col) / block_load))


def _compare_blocks(
    build_side: DataFrame,
    probe_side: DataFrame,
    features: DataFrame,
    scheme: MinHash,
    block_load: int,
) -> DataFrame:
    """Compare the build and probe sides of each ``block`` and return the edges between groups.

    A block with a large probe load (``crowd``) is salted: its build side is replicated for each
    ``lane`` value, and its probes are split across the replicas.
    """
    probe_rows = (
        probe_side.groupBy("block", "doc_id", "group")
        .agg(F.max("crowd").alias("crowd"))
        .select(
            "block",
            "doc_id",
            "group",
            _assign_sub_block("crowd", block_load).alias("lane"),
        )
    )
    build_rows = build_side.select("block", "doc_id", "group").distinct()
    build_rows = build_rows.join(probe_rows.select("block", "lane").distinct(), "block")
    combined = build_rows.withColumn("visits", F.lit(False)).unionByName(
        probe_rows.withColumn("visits", F.lit(True))
    )
    partitioned = (
        combined.hint("shuffle_hash")
        .join(features, "doc_id")
        .withColumn("meeting", F.xxhash64("block", "lane"))
        .select("meeting", "visits", *Document._fields)
        .repartition("meeting")
        .sortWithinPartitions("meeting", "visits", "doc_id")
    )

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = _iter_duplicate_edges(scheme, batches)
        while chunk := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(np.array(chunk, np.int64).T), ["node", "parent"])

    return partitioned.mapInArrow(iter_edge_batches, "node long, parent long")


def _iter_duplicate_edges(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int]]:
    rows = (row for batch in batches for row in zip(*map(_values, batch.columns)))
    for _, block_rows in groupby(rows, itemgetter(0)):
        for is_probe, side_rows in groupby(block_rows, itemgetter(1)):
            documents = (Document(*row[2:]) for row in side_rows)
            if not is_probe:
                block = ComparisonBlock(scheme, list(documents))
                continue
            for probe in documents:
                block.receive(probe)
            yield from block.links()


def _values(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy()
    bounds = column.offsets.to_pylist()
    return [values[start:end] for start, end in zip(bounds, bounds[1:])]


def _compute_profiles(scheme: MinHash, texts: pa.Array) -> pa.StructArray:
    """Compute each document's shingle count, shingle set digest and LSH buckets."""
    shingle_sets = scheme.shingles(texts)
    fields = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(
            [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
        ),
        "buckets": matrix_to_list_array(scheme.bands(scheme.minima(shingle_sets))),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _compute_comparison_features(scheme: MinHash, texts: pa.Array) -> pa.StructArray:
    """Compute LSH buckets, signatures and shingles. Only needed for documents with candidates."""
    shingle_sets = scheme.shingles(texts)
    minhashes = scheme.minima(shingle_sets)
    fields = {
        "buckets": matrix_to_list_array(scheme.bands(minhashes)),
        "signature": matrix_to_list_array(scheme.signatures(minhashes)),
        "shingles": to_list_array(
            offsets(list(map(len, shingle_sets))), np.concatenate(shingle_sets)
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
