"""Graph analysis of the city network formed by legs and tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.money import SUM_TYPE
from tripledger.functions.text import fold
from tripledger.operators.columns import with_columns_evaluated_once
from tripledger.operators.graph import pagerank, shortest_paths
from tripledger.operators.quantiles import cumulative_counts, quantile
from tripledger.operators.ranking import top_k
from tripledger.runtime import materialize


def _build_city_edges(df: DataFrame) -> DataFrame:
    """Add normalized ``source`` and ``target`` cities, dropping missing names and self-loops."""
    edges = with_columns_evaluated_once(
        df, {"source": fold("origin"), "target": fold("destination")}
    )
    return edges.filter("source != '' AND target != '' AND source != target")


def city_hub_rank(
    legs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each city's inbound and outbound leg counts and its PageRank weighted by leg count."""
    leg_counts = legs.groupBy("origin", "destination").agg(F.count("*").alias("legs"))
    routes = (
        _build_city_edges(leg_counts)
        .groupBy("source", "target")
        .agg(F.sum("legs").alias("weight"))
    )
    return pagerank(routes, iterations, damping).toDF(
        "city", "legs_in", "legs_out", "hub_score"
    )


def cheapest_fare_paths(tickets: DataFrame) -> DataFrame:
    """Find the cheapest path and the direct fare from the busiest origin to each city.

    ``tickets`` must include ``origin`` and ``destination``. Routes are weighted by median fare.
    """
    fare_counts = cumulative_counts(
        _build_city_edges(tickets.filter("fare > 0")), ["source", "target"], "fare"
    )
    routes = materialize(
        fare_counts.groupBy("source", "target").agg(
            F.sum("rows").alias("tickets"), quantile("fare", 50).alias("fare")
        )
    )
    departures = routes.groupBy("source").agg(F.sum("tickets").alias("tickets"))
    top_origin = materialize(top_k(departures, "tickets", "source", 1).select("source"))

    paths = shortest_paths(
        routes.withColumn("cost", F.col("fare").cast(SUM_TYPE)), top_origin.toDF("node")
    )
    direct_fares = routes.join(top_origin, "source").select(
        F.col("target").alias("node"), "fare"
    )
    return paths.join(direct_fares, "node", "left").toDF(
        "city", "path_fare", "hops", "direct_fare"
    )
