"""Trip cost prediction from duration, urgency and leg counts.

Uses ridge regression on log cost. Errors are relative, so a few mistyped amounts do not distort
the fit, and the normal equations need only one pass over the trips.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.text import fold
from tripledger.operators.columns import with_columns_evaluated_once
from tripledger.operators.joins import salted_join
from tripledger.plans.silver import filter_valid_date_trips
from tripledger.runtime import materialize

# Normalized names of the transport modes that need a ticket.
_AIR_MODE = "aereo"
_TICKETED_SURFACE_MODES = ("rodoviario", "ferroviario", "fluvial")

# The model's only inputs. Monetary amounts are excluded.
PROFILE_COLUMNS = (
    "duration_days",
    "urgent",
    "legs",
    "air_legs",
    "surface_legs",
    "foreign_legs",
)

_NUM_HASH_FEATURES = 512
_RIDGE_PENALTY = 1e-3
_MAX_LOG_COST = math.log(1e17)


def trip_profiles(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Return id, start date, cost and ``PROFILE_COLUMNS`` for trips with valid dates and cost > 0."""
    mode = F.col("mode")
    leg_predicates = {
        "legs": F.lit(True),
        "air_legs": mode == _AIR_MODE,
        "surface_legs": mode.isin(*_TICKETED_SURFACE_MODES),
        "foreign_legs": (mode == _AIR_MODE) & F.isnull("destination_state"),
    }
    leg_counts = (
        with_columns_evaluated_once(legs, {"mode": fold("transport_mode")})
        .groupBy("trip_key")
        .agg(
            *(
                F.count_if(predicate).alias(name)
                for name, predicate in leg_predicates.items()
            )
        )
    )
    passthrough_cols = ["trip_id", "start_date", "total_amount"]
    is_urgent = fold("urgent").eqNullSafe("sim").alias("urgent")
    valid_trips = filter_valid_date_trips(trips).filter("total_amount > 0")
    valid_trips = materialize(
        valid_trips.select(*passthrough_cols, "trip_key", "duration_days", is_urgent)
    )
    joined_df = salted_join(
        valid_trips, leg_counts, ["trip_key"], "left", spread_by="trip_id"
    )
    return joined_df.fillna(0, list(leg_predicates)).select(
        *passthrough_cols, *PROFILE_COLUMNS
    )


def train(profiles: DataFrame, path: str) -> bool:
    """Fit the model on ``trip_profiles`` output and save it. Return False if the input is empty.

    Trips with the same profile are aggregated into one weighted sample. Exact decimal sums and a
    fixed sort order make the model independent of input partitioning and row order.
    """
    if profiles.isEmpty():
        return False
    log_cost = (
        F.avg(F.log("total_amount").cast("decimal(18,12)"))
        .cast("double")
        .alias("log_cost")
    )
    training_df = (
        profiles.groupBy(*PROFILE_COLUMNS)
        .agg(F.count("*").alias("trips"), log_cost)
        .orderBy(*PROFILE_COLUMNS)
    )
    regression = LinearRegression(
        labelCol="log_cost", weightCol="trips", regParam=_RIDGE_PENALTY, solver="normal"
    )
    regression.fit(_with_features(training_df)).save(path)
    return True


def score(profiles: DataFrame, path: str | None) -> DataFrame:
    """Return each trip's cost and ``predicted_amount``, which is null without a model ``path``."""
    predicted = F.lit(None).cast("double")
    if path:
        profiles = LinearRegressionModel.load(path).transform(_with_features(profiles))
        predicted = F.exp(F.least("prediction", F.lit(_MAX_LOG_COST)))
    return profiles.select(
        "trip_id", "total_amount", predicted.alias("predicted_amount")
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add ``features``: log terms for the overall trend and bucketed crosses for nonlinearity."""

    def bucketize(column: str, buckets_per_doubling: int) -> Column:
        return F.floor(F.log2(F.col(column) + 1) * buckets_per_doubling)

    def cross_features(left: Column, right: Column) -> Column:
        return F.struct(left, right).cast("string")

    log_days = F.log(F.col("duration_days") + 0.5)
    leg_count_cols = [name for name in PROFILE_COLUMNS if name.endswith("legs")]
    inputs = {
        "log_days": log_days,
        **{f"log_{name}": F.log1p(name) for name in leg_count_cols},
        **{f"days_by_{name}": log_days * F.log1p(name) for name in leg_count_cols},
        "shape": cross_features(
            bucketize("duration_days", 2), bucketize("air_legs", 2)
        ),
        "reach": cross_features(bucketize("legs", 1), bucketize("foreign_legs", 1)),
        "haste": cross_features(F.col("urgent"), bucketize("air_legs", 1)),
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(inputs), outputCol="features"
    )
    return hasher.transform(profiles.withColumns(inputs))
