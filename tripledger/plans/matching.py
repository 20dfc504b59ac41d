"""Fuzzy matching and entity resolution for city and traveler names."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.text import fold
from tripledger.operators.columns import drop_null_rows
from tripledger.operators.graph import connected_components
from tripledger.operators.joins import salted_join
from tripledger.operators.spelling import group_by_single_edit
from tripledger.plans.silver import filter_named_trips
from tripledger.runtime import materialize


def city_spelling_variants(legs: DataFrame) -> DataFrame:
    """Suggest spelling corrections for normalized destination names.

    The suggestion is the most frequent name at edit distance 1 in the same state, provided it is
    more frequent than the original.
    """
    spellings = drop_null_rows(legs, ["destination"]).groupBy(
        "destination_state", "destination"
    )
    city_counts = materialize(
        spellings.count()
        .groupBy(
            fold("destination_state").alias("state"), fold("destination").alias("name")
        )
        .agg(F.sum("count").alias("legs"))
    )
    # The minimum of this struct is the name with the most legs, with ties broken by ascending name.
    sort_key = F.struct((-F.col("legs")).alias("rarity"), "name", "legs")
    return (
        group_by_single_edit(city_counts, "state", "name")
        .withColumn("best", F.min(sort_key).over(Window.partitionBy("family")))
        .filter("best.legs > legs")
        .groupBy("state", "name", "legs")
        .agg(F.min("best").alias("best"))
        .select(
            F.col("state").alias("destination_state"),
            F.col("name").alias("misspelling"),
            F.col("legs").alias("misspelling_legs"),
            F.col("best.name").alias("suggestion"),
            F.col("best.legs").alias("suggestion_legs"),
        )
    )


def traveler_identities(raw_trips: DataFrame) -> DataFrame:
    """Resolve raw trip rows to persons, each identified by their lowest ``row_id``, not by tax id.

    Two rows match if they share a tax id and their normalized names are within edit distance 1,
    or if they share an agency code and a normalized name. Matches are transitive. The graph has
    one node per alias (a name with a tax id or an agency code), however many rows use it.
    """
    df = filter_named_trips(raw_trips).select(
        "row_id",
        fold("traveler_name").alias("name"),
        # Intermediate results go to the shared folder. The tax id space is small enough to
        # brute-force, so hashes are salted with a secret that is discarded when the job ends.
        F.sha2(F.concat(F.lit(secrets.token_hex()), "traveler_tax_id"), 256).alias(
            "tax_id"
        ),
        "agency_code",
    )
    alias = F.coalesce(_alias("tax_id"), _alias("agency_code"))
    df = materialize(df.withColumn("node", alias))

    aliased_df = drop_null_rows(df, ["node"])
    aliases = materialize(
        aliased_df.groupBy("node")
        .agg(F.min("row_id").alias("first_row_id"))
        .join(connected_components(_build_alias_edges(df)), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    persons = aliases.groupBy("component").agg(
        F.min("first_row_id").alias("person_id"),
        F.count_distinct("node.name").alias("name_count"),
    )
    alias_to_person = salted_join(
        aliases, persons, ["component"], spread_by="first_row_id"
    )
    resolved_df = salted_join(aliased_df, alias_to_person, ["node"], spread_by="row_id")

    singletons = df.filter(F.isnull("node")).select("row_id", "row_id", F.lit(1))
    return resolved_df.select("row_id", "person_id", "name_count").union(singletons)


def _alias(id_col: str) -> Column:
    """Build an alias struct from the row's name and ``id_col``, or null if that column is null."""
    alias = F.struct(F.lit(id_col).alias("kind"), F.col(id_col).alias("id"), "name")
    return F.when(F.isnotnull(id_col), alias)


def _build_alias_edges(df: DataFrame) -> DataFrame:
    """Build edges between aliases in the same row, or with the same tax id and similar names."""
    with_tax_id_df = drop_null_rows(df, ["tax_id"])
    same_row_edges = drop_null_rows(with_tax_id_df, ["agency_code"]).select(
        F.col("node").alias("source"), _alias("agency_code").alias("target")
    )
    names = with_tax_id_df.select("tax_id", "name").distinct()
    # Link each alias to the minimum in its match group to connect them without generating all pairs.
    fuzzy_match_edges = group_by_single_edit(names, "tax_id", "name").select(
        _alias("tax_id").alias("source"),
        F.min(_alias("tax_id")).over(Window.partitionBy("family")).alias("target"),
    )
    return same_row_edges.unionByName(
        fuzzy_match_edges.filter("source != target")
    ).distinct()
