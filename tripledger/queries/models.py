"""Entry points for model training and scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.models import (
    anomalies,
    forecast,
    segments,
    topics,
    transport_mode,
    trip_cost,
)
from tripledger.plans.silver import clean_trips
from tripledger.queries.support import CUTOFF, loaded_before, read_silver, stored
from tripledger.runtime import materialize, scratch_path
from tripledger.schema import LEGS, PAYMENTS, TRIPS
from tripledger.sources.dataset import read_raw


def trip_cost_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train a cost model on trips starting before ``cutoff``, save it and score the rest."""
    trips = read_silver(spark, data_dir, TRIPS)
    legs = read_silver(spark, data_dir, LEGS)
    features = materialize(trip_cost.trip_profiles(trips, legs))
    is_training = F.col("start_date") < cutoff
    model_path = scratch_path(spark, "trip-cost-model")
    trained = trip_cost.train(features.filter(is_training), model_path)
    return trip_cost.score(
        features.filter(~is_training), model_path if trained else None
    )


def transport_mode_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit mode rules on labeled legs loaded before ``cutoff``, save them and score the rest."""
    legs = read_silver(spark, data_dir, LEGS, "row_id", "loaded_at", "origin_state")
    is_training = loaded_before(cutoff) & F.isnotnull("transport_mode")
    rules = stored(
        "transport_mode_rules", transport_mode.learn_rules(legs.filter(is_training))
    )
    return transport_mode.predict_modes(legs.filter(~is_training), rules)


def traveler_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group travelers into five segments by trip frequency, cost and duration."""
    return segments.traveler_segments(read_silver(spark, data_dir, TRIPS))


def agency_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next six months of travel cost per agency, adjusted for late-arriving trips."""
    return forecast.agency_spend_forecast(
        read_silver(spark, data_dir, TRIPS, "loaded_at")
    )


def trip_reason_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the free-text trip reasons and return the cost per topic."""
    return topics.trip_reason_topics(read_silver(spark, data_dir, TRIPS))


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each payment relative to its type, payer and trip."""
    payments = read_silver(spark, data_dir, PAYMENTS, "row_id", "paying_agency")
    # Parse thousands separators, or a claim of 1.234,56 becomes 0 and its payment looks anomalous.
    trips = clean_trips(read_raw(spark, data_dir, TRIPS), thousands=".")
    return anomalies.payment_anomaly_scores(payments, trips)
