"""Iterative graph algorithms on edge tables with columns ``source`` and ``target``.

Nodes may be of any orderable type but not null. State is checkpointed to shared storage every few
iterations, which truncates the lineage and limits recomputation after an executor failure. The
edges are bucketed once, so each iteration shuffles only the node state.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.operators.columns import union_all
from tripledger.operators.joins import BucketedJoinSide, find_hot_keys, salted_join
from tripledger.runtime import materialize

_STEPS_PER_WRITE = 5


def _edge(source: Column, target: Column, **attributes: Column) -> list[Column]:
    columns = {"source": source, "target": target, **attributes}
    return [column.alias(name) for name, column in columns.items()]


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Sum the edge ``weight`` of each ``node`` into ``weight_in`` and ``weight_out``."""
    outgoing = edges.select(
        F.col("source").alias("node"), F.col("weight").alias("weight_out")
    )
    incoming = edges.select(
        F.col("target").alias("node"), F.col("weight").alias("weight_in")
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("weight_in", "weight_out")
    )
    return union_all([outgoing, incoming]).groupBy("node").agg(*totals)


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``weighted_degrees`` plus a PageRank ``score``, for distinct edges with a ``weight``.

    Scores start uniform and always sum to 1. A dangling node's score is spread over all nodes.

    In each iteration, dangling nodes and teleportation contribute equally to every node. The scores
    are therefore a linear combination of the uniform distribution propagated 0, 1, 2 or more steps
    along the edges only. Propagation needs no global aggregation between steps, and the
    coefficients are derived afterwards from the total mass at each step.
    """
    edges = materialize(edges)
    nodes = materialize(weighted_degrees(edges))
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("weight_out") == 0)
    ).first()
    if num_nodes == 0:
        return nodes.withColumn("score", F.lit(0.0))

    masses = _propagate_mass(
        _build_transition_matrix(edges, nodes),
        nodes.withColumn("mass", F.lit(1 / num_nodes)),
        iterations,
    )
    step_totals = dict(masses.groupBy("step").sum("mass").collect())
    coeffs = np.ones(1)
    for _ in range(iterations):
        damped = damping * coeffs
        retained_mass = sum(
            coeff * step_totals[step] for step, coeff in enumerate(damped, start=1)
        )
        coeffs = np.append(1 - retained_mass, damped)
    score = F.sum(F.get(F.lit(coeffs.tolist()), "step") * F.col("mass")).alias("score")
    return nodes.join(masses.groupBy("node").agg(score), "node")


def _build_transition_matrix(edges: DataFrame, nodes: DataFrame) -> BucketedJoinSide:
    """Compute each edge's transition probability (``share``) and add a self-loop per node."""
    hot_keys = find_hot_keys(edges, ["source"])
    sources = nodes.withColumnRenamed("node", "source")
    joined = salted_join(edges, sources, ["source"], spread_by="target", hot=hot_keys)
    links = joined.selectExpr(
        "source", "target", "weight / weight_out AS share", "false AS stays"
    )
    loops = nodes.select(
        _edge(F.col("node"), F.col("node"), share=F.lit(0.0), stays=F.lit(True))
    )
    return BucketedJoinSide(links.unionByName(loops), "source", "target", hot_keys)


def _propagate_mass(
    transitions: BucketedJoinSide, initial: DataFrame, steps: int
) -> DataFrame:
    """Return the ``mass`` of each ``node`` after each ``step`` from 0 to ``steps``."""
    history = [initial.select("node", F.lit(0).alias("step"), "mass")]
    for completed in range(0, steps, _STEPS_PER_WRITE):
        masses, mass_cols = history[-1].filter(F.col("step") == completed).drop(
            "step"
        ), ["mass"]
        for _ in range(min(_STEPS_PER_WRITE, steps - completed)):
            # Self-loops carry forward the masses computed since the last checkpoint.
            sums = [f"sum(if(stays, {name}, 0)) AS {name}" for name in mass_cols[1:]]
            mass_cols.append(f"mass_{len(mass_cols)}")
            sums.append(f"sum({mass_cols[-2]} * share) AS {mass_cols[-1]}")
            messages = transitions.join(masses.withColumnRenamed("node", "source"))
            masses = messages.groupBy(F.col("target").alias("node")).agg(
                *map(F.expr, sums)
            )
        by_step = materialize(masses).select(
            "node", F.posexplode(F.array(*mass_cols[1:]))
        )
        history.append(
            by_step.selectExpr("node", f"pos + {completed + 1} AS step", "col AS mass")
        )
    return union_all(history)


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from any ``node`` in ``sources`` to each reachable ``node``.

    Edges must have a non-negative ``cost``. ``hops`` is the fewest edges among the cheapest paths.
    Uses Bellman-Ford, relaxing only the edges of nodes that improved in the previous iteration.
    """
    cost_type = edges.schema["cost"].dataType
    zero_cost = F.lit(0).cast(cost_type)
    # A zero-cost self-loop carries each node's best path into the next iteration.
    nodes = (
        edges.select(F.col("target").alias("node"))
        .union(sources.select("node"))
        .distinct()
    )
    loops = nodes.select(
        _edge(F.col("node"), F.col("node"), price=zero_cost, length=F.lit(0))
    )
    links = edges.select(
        "source", "target", F.col("cost").alias("price"), F.lit(1).alias("length")
    )
    hot_keys = find_hot_keys(edges, ["source"])
    bucketed_edges = BucketedJoinSide(
        links.unionByName(loops), "source", "target", hot_keys
    )

    # Ordered by cost, then hops. Ties keep the existing path, so the node is not marked improved.
    path = F.struct(
        (F.col("cost") + F.col("price")).cast(cost_type).alias("cost"),
        (F.col("hops") + F.col("length")).alias("hops"),
        (F.col("length") > 0).alias("improved"),
    )
    best_paths = sources.select("node").withColumns(
        {"cost": zero_cost, "hops": F.lit(0), "improved": F.lit(True)}
    )
    while True:
        for _ in range(_STEPS_PER_WRITE):
            candidates = bucketed_edges.join(
                best_paths.withColumnRenamed("node", "source")
            )
            best_paths = (
                candidates.filter("improved OR length = 0")
                .groupBy(F.col("target").alias("node"))
                .agg(F.min(path).alias("path"))
                .select("node", "path.*")
            )
        best_paths = materialize(best_paths)
        if best_paths.filter("improved").isEmpty():
            return best_paths.drop("improved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into its neighbor with the lowest hash, reseeded at every
    iteration. The graph shrinks by a constant factor per iteration even if it is one long chain.
    """
    mappings = []
    edges = materialize(edges.select("source", "target"))
    while not mappings or not edges.isEmpty():
        mapping, edges = _contract_graph(edges, seed=len(mappings))
        mappings.append(mapping)

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        joined = salted_join(
            mapping, final_labels, ["component"], "left", spread_by="node"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction round and return the node-to-component mapping and remaining edges."""

    def node_hash(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    source, target = F.col("source"), F.col("target")
    preferred = F.when(node_hash("source") <= node_hash("target"), source).otherwise(
        target
    )
    endpoints = edges.select(
        F.explode(F.array(source, target)).alias("node"), preferred.alias("choice")
    )
    mapping = materialize(
        endpoints.groupBy("node").agg(
            F.min_by("choice", node_hash("choice")).alias("component")
        )
    )

    hot_keys = find_hot_keys(endpoints, ["node"])
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        endpoint_mapping = mapping.toDF(endpoint, f"new_{endpoint}")
        edges = salted_join(
            edges, endpoint_mapping, [endpoint], spread_by=opposite, hot=hot_keys
        )
    new_endpoints = ("new_source", "new_target")
    remaining = edges.select(_edge(F.least(*new_endpoints), F.greatest(*new_endpoints)))
    return mapping, materialize(remaining.filter(source != target).distinct())
