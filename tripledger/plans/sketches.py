"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.money import AMOUNT_TYPE, from_cents, to_cents
from tripledger.operators.columns import drop_null_rows
from tripledger.plans.silver import filter_named_trips

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.02% at 99% confidence.
_KLL_SIZE = 16_384
# A frequent-items sketch with c counters has an error of at most 3.5 / c of the row count.
_COUNTERS_PER_SHARE = 8
# With up to a million input tasks, no task merges more than this many sketches per group.
_MERGE_GROUPS = 1_000


def _merge_group() -> Column:
    """Return the bucket key for a two-stage merge, so no single task receives every sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")


def traveler_sketches(trips: DataFrame) -> DataFrame:
    """Count trips and build a HyperLogLog sketch of traveler names per agency and start year."""
    # Hash the names first, because the sketch ignores empty strings.
    name_sketch = F.hll_sketch_agg(F.xxhash64("traveler_name"), _HLL_LOG_REGISTERS)
    return (
        filter_named_trips(trips)
        .select("*", F.year("start_date").alias("start_year"), _merge_group())
        .groupBy("agency_name", "start_year", "merge_group")
        .agg(F.count("*").alias("trips"), name_sketch.alias("names"))
        .groupBy("agency_name", "start_year")
        .agg(
            F.sum("trips").alias("trip_count"), F.hll_union_agg("names").alias("names")
        )
    )


def estimate_distinct_travelers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct travelers per agency and year, per agency and overall from the sketches."""
    levels = F.lit(["year", "agency", "all"])
    estimates = sketches.rollup("agency_name", "start_year").agg(
        F.get(levels, F.bit_count(F.grouping_id())).alias("rollup_level"),
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("names")).alias("traveler_estimate"),
    )
    return estimates.select(
        "rollup_level", "agency_name", "start_year", "trip_count", "traveler_estimate"
    )


def estimate_payment_quantiles(
    payments: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount quantiles per payment type.

    The KLL sketch stores integer cents, so each estimate is an actual payment amount;
    ``percentile_approx`` would lose precision on large amounts by converting them to double.
    """
    partial_sketches = (
        payments.select("payment_type", "amount", _merge_group())
        .groupBy("payment_type", "merge_group")
        .agg(
            F.kll_sketch_agg_bigint(to_cents(F.col("amount")), _KLL_SIZE).alias(
                "sketch"
            )
        )
    )
    merged_sketches = partial_sketches.groupBy("payment_type").agg(
        F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch")
    )

    def estimate_quantile(percentile: int) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        return from_cents(cents).cast(AMOUNT_TYPE).alias(f"p{percentile}_amount")

    count = F.kll_sketch_get_n_bigint("sketch").alias("payment_count")
    return merged_sketches.select(
        "payment_type", count, *map(estimate_quantile, percentiles)
    )


def estimate_frequent_routes(legs: DataFrame, error: float = 0.001) -> DataFrame:
    """Estimate the most frequent routes in a single pass that shuffles only sketches.

    With N legs, estimates are within ``error * N`` of the true count. Every route with at least
    ``2 * error * N`` legs is returned, and none with fewer than ``error * N``.
    """
    num_counters = F.lit(math.ceil(_COUNTERS_PER_SHARE / error))
    route_columns = ["origin", "destination"]
    routes = drop_null_rows(legs, route_columns).select(
        F.concat(F.length("origin"), F.lit(":"), *route_columns).alias("route"),
        _merge_group(),
    )
    partial_sketches = routes.groupBy("merge_group").agg(
        F.count("*").alias("legs"),
        F.call_function("approx_top_k_accumulate", F.col("route"), num_counters).alias(
            "sketch"
        ),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_routes = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(1 / error))
    )
    estimates = (
        partial_sketches.groupBy(F.lit(True).alias("everything"))
        .agg(F.sum("legs").alias("legs"), top_routes.alias("top"))
        .select("legs", F.inline("top"))
        .filter(F.col("count") >= 1.5 * error * F.col("legs"))
    )
    origin_length = F.substring_index("item", ":", 1).cast("int")
    cities = F.substr("item", F.instr("item", ":") + 1)
    return estimates.select(
        F.left(cities, origin_length).alias("origin"),
        F.substr(cities, origin_length + 1).alias("destination"),
        F.col("count").alias("leg_estimate"),
    )
