"""Traveler segmentation by trip frequency, cost and duration."""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.models.clustering import fit_best_kmeans
from tripledger.plans.silver import filter_named_trips
from tripledger.runtime import materialize

_METRIC_COLUMNS = ("trip_count", "avg_cost", "avg_days")


def traveler_segments(trips: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each named traveler's trip count, average cost and duration, and ``segment_no``.

    The metrics are heavy-tailed and have different units, so they are log-transformed and
    standardized before k-means.
    """
    travelers = materialize(
        filter_named_trips(trips)
        .groupBy("agency_name", "traveler_name")
        .agg(
            F.count("*").alias("trip_count"),
            (F.sum("total_amount").cast("double") / F.count("*")).alias("avg_cost"),
            F.avg(F.greatest("duration_days", F.lit(0))).alias("avg_days"),
        )
    )
    if travelers.isEmpty():
        return travelers.withColumn("segment_no", F.lit(0))

    log_metrics = {f"log_{name}": F.log1p(name) for name in _METRIC_COLUMNS}
    assembler = VectorAssembler(inputCols=list(log_metrics), outputCol="logs")
    features_df = assembler.transform(travelers.withColumns(log_metrics))
    scaler = StandardScaler(withMean=True, inputCol="logs", outputCol="features")
    features_df = scaler.fit(features_df).transform(features_df)
    clustered_df = fit_best_kmeans(features_df, num_segments).transform(features_df)
    return clustered_df.select(
        *travelers.columns, F.col("prediction").alias("segment_no")
    )
