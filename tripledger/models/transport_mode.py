"""Transport mode prediction for a leg, based only on its route.

The model is a human-readable rule table holding the most frequent mode at four levels: city pair,
state pair, intrastate or interstate, and global. Apart from the global fallback, a rule is kept
only if its mode has a significant lead. Each leg uses the most specific matching rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.text import fold
from tripledger.operators.joins import salted_join
from tripledger.operators.ranking import ranking_order, dedup_first, top_k_per_group
from tripledger.runtime import materialize

ROUTE_COLUMNS = ("origin", "origin_state", "destination", "destination_state")

# Minimum lead over the runner-up, in standard deviations assuming both modes are equally likely.
_MIN_LEAD_MARGIN = 2.0
_GLOBAL_LEVEL = 3


def _explode_contexts(routes: DataFrame) -> DataFrame:
    """Explode each route into one row per ``context``; ``level`` 0 is the most specific."""

    def undirected_key(left: Column, right: Column) -> Column:
        return F.concat(F.least(left, right), F.greatest(left, right))

    origin_state = F.col("origin_state")
    destination_state = F.col("destination_state")
    contexts = F.array(
        undirected_key(
            F.array("origin", origin_state), F.array("destination", destination_state)
        ),
        undirected_key(F.array(origin_state), F.array(destination_state)),
        F.array((origin_state == destination_state).cast("string")),
        F.array().cast("array<string>"),
    )
    normalized_df = routes.withColumns({name: fold(name) for name in ROUTE_COLUMNS})
    return normalized_df.select("*", F.posexplode(contexts).alias("level", "context"))


def learn_rules(legs: DataFrame) -> DataFrame:
    """Learn the rule table: ``level``, ``context``, ``mode`` and the support count ``legs``."""
    routes = (
        legs.filter(F.isnotnull("transport_mode"))
        .groupBy(*ROUTE_COLUMNS, "transport_mode")
        .count()
    )
    mode_counts = (
        _explode_contexts(routes.withColumn("mode", fold("transport_mode")))
        .groupBy("level", "context", "mode")
        .agg(F.sum("count").alias("legs"))
    )
    top_modes = top_k_per_group(
        mode_counts, ["level", "context"], ranking_order("legs", "mode"), 2
    )
    rules = top_modes.groupBy("level", "context").agg(
        F.min_by("mode", "rank_no").alias("mode"),
        F.max("legs").alias("legs"),
        F.sum("legs").alias("top_two"),
    )
    margin = 2 * F.col("legs") - F.col("top_two")
    is_significant = margin >= _MIN_LEAD_MARGIN * F.sqrt("top_two")
    return rules.filter(is_significant | (F.col("level") == _GLOBAL_LEVEL)).drop(
        "top_two"
    )


def predict_modes(legs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each leg's ``row_id``, normalized ``known_mode`` and ``predicted_mode``.

    Rules are looked up once per distinct route, not once per leg.
    """
    legs = legs.withColumn("route", F.struct(*ROUTE_COLUMNS))
    routes = legs.select("route").distinct().select("route", "route.*")
    contexts = materialize(
        _explode_contexts(routes).select("route", "level", "context")
    )
    matches = salted_join(contexts, rules, ["level", "context"], spread_by="route")
    best_matches = dedup_first(
        matches.select("route", "level", "mode"), ["route"], ["level"]
    )
    return salted_join(
        legs, best_matches, ["route"], "left", spread_by="row_id"
    ).select(
        "row_id",
        fold("transport_mode").alias("known_mode"),
        F.col("mode").alias("predicted_mode"),
    )
