"""Maximum inner product search over embeddings, using one vantage-point tree per shard.

Input rows have an integer ``vec_id`` and an array ``embedding``; other columns are ignored. Rows
with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or
non-finite component. Duplicate ids keep the lexicographically greatest vector. Shorter vectors are
zero-padded.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.vantage_tree import TreeSearch, build_tree
from tripledger.runtime import materialize, prepare_workers

_INDEX_SCHEMA = (
    "vec_id long, embedding array<double>, shard int, place long, radius double"
)
_QUERY_BATCH_SIZE = 4_096


def build_index(vectors: DataFrame, *, shard_numbers: int = 4_000_000) -> DataFrame:
    """Build a sharded vector index as a plain table that can be stored and searched later.

    Each shard holds up to about ``shard_numbers`` vector components. Vectors are hash-partitioned
    by id, so duplicate embeddings do not skew the shards.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    valid_vectors = materialize(_clean_vectors(vectors))
    num_vectors, dimension = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    min_shards = math.ceil(num_vectors * (dimension or 0) / shard_numbers)
    num_shards = max(min_shards, spark.sparkContext.defaultParallelism)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        order, radii = build_tree(_to_matrix(shard, _get_max_dimension(shard)))
        tree = shard.take(order).append_column("place", pa.array(np.arange(len(order))))
        return tree.append_column("radius", pa.array(radii))

    sharded = valid_vectors.withColumn("shard", _hash_partition_id(num_shards))
    return materialize(
        sharded.groupBy("shard").applyInArrow(build_shard_tree, _INDEX_SCHEMA)
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    relaxation: float = 1.5,
    block_numbers: int = 4_000_000,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product. Ties go to the smaller id, and a query never
    matches its own id. The search is exact when ``relaxation`` is 1. Larger values prune more
    aggressively, and may miss a neighbour that is better by less than that factor in both score and
    distance.

    Queries are cogrouped with shards in blocks of about ``block_numbers`` values (vector components
    plus neighbours), so task memory is bounded regardless of input size. Each shard is replicated
    once per block and each block once per shard, so shuffle volume is lowest when shards and blocks
    are of similar size.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    prepare_workers(index.sparkSession)
    valid_queries = materialize(_clean_vectors(queries))
    num_values = valid_queries.agg(F.sum(F.size("embedding") + k)).first()[0] or 1
    num_blocks = math.ceil(num_values / block_numbers)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        tree = tree.sort_by("place")
        ids = tree["vec_id"].to_numpy()
        if not (len(tree) and len(block)):
            return pa.table(
                {"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)}
            )
        dimension = max(_get_max_dimension(tree), _get_max_dimension(block))
        vectors = _to_matrix(tree, dimension)
        radii = tree["radius"].to_numpy()

        def search_batch(batch: pa.Table) -> pa.Table:
            query_ids = batch["vec_id"].to_numpy()
            result = TreeSearch(
                ids, vectors, radii, _to_matrix(batch, dimension), k + 1, relaxation
            )
            row, rank = np.nonzero(
                (result.scores > -np.inf) & (ids[result.places] != query_ids[:, None])
            )
            columns = [
                query_ids[row],
                ids[result.places[row, rank]],
                result.scores[row, rank],
            ]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        starts = range(0, len(block), _QUERY_BATCH_SIZE)
        return pa.concat_tables(
            search_batch(block.slice(start, _QUERY_BATCH_SIZE)) for start in starts
        )

    trees = index.withColumn("block", _explode_partition_ids(num_blocks)).groupBy(
        "shard", "block"
    )
    replicated_queries = valid_queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))
    candidates = trees.cogroup(
        replicated_queries.groupBy("shard", "block")
    ).applyInArrow(search_shard, "query_id long, vec_id long, score double")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) embedding"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = typed.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _get_max_dimension(vectors: pa.Table) -> int:
    return pc.max(pc.list_value_length(vectors["embedding"])).as_py()


def _to_matrix(vectors: pa.Table, dimension: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors["embedding"]).to_numpy()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        vectors["embedding"]
    ).to_numpy()
    return matrix
