"""Connected components for mostly star-shaped graphs, such as graphs of duplicate documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.joins import find_hot_keys, salted_join
from tripledger.runtime import materialize


def compute_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return an edge from each node to the smallest node in its connected component.

    Input edges must point from a ``node`` to a smaller ``parent``. Component roots have no output
    row. In each iteration, a node keeps only the edge to its smallest parent, that edge is
    redirected to the grandparent (pointer jumping), and its parents are connected to each other.
    Stars converge immediately and chains halve in length, whereas random contraction would need
    many iterations for both.
    """
    edges_df = materialize(edges_df.select("node", "parent"))
    while not _is_star_forest(edges_df):
        hot_keys = find_hot_keys(_explode_endpoints(edges_df), ["end"])
        min_parent_df = edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        with_min_parent_df = salted_join(
            edges_df, min_parent_df, ["node"], spread_by="parent", hot=hot_keys
        )
        grandparent_df = min_parent_df.toDF("parent", "above")
        joined_df = salted_join(
            with_min_parent_df,
            grandparent_df,
            ["parent"],
            "left",
            spread_by="node",
            hot=hot_keys,
        )

        src = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("least")
        )
        dst = F.coalesce("above", "parent")
        edge_columns = F.greatest(src, dst).alias("node"), F.least(src, dst).alias(
            "parent"
        )
        edges_df = materialize(
            joined_df.filter(src != dst).select(*edge_columns).distinct()
        )
    return edges_df


def _explode_endpoints(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    degrees_df = (
        _explode_endpoints(edges_df)
        .groupBy("end")
        .agg(F.count("*").alias("n"), F.max("is_child").alias("child"))
    )
    return degrees_df.filter("child = 1 AND n > 1").count() == 0
