"""Monthly travel cost forecast per agency, adjusted for late-arriving trips.

The cost loaded for an agency and month is modelled as

    agency level x seasonal trend factor x completion factor (the fraction loaded so far).

The seasonal trend (``shape``) and completion factors are pooled across agencies, because most have
too little data to estimate either. Without the completion factor, recent months would look like a
drop in spending.

All months are included in the fit. A month's weight decays with its distance from the forecast
origin, and is reduced if its trip count is unusually low, as when it holds only mistyped dates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.money import SUM_TYPE
from tripledger.functions.text import fold
from tripledger.operators.ranking import ranking_order, dedup_first
from tripledger.runtime import materialize

_HALF_LIFE_MONTHS = 12
# A month with this fraction of the typical trip count gets half weight.
_SPARSE_MONTH_THRESHOLD = 0.15
# Trends are not expected to persist, so they are damped over roughly this many years.
_TREND_YEARS = 10
# Ridge penalties that keep seasonality and trend from overfitting a short history.
_SEASON_PENALTY = 0.05
_TREND_PENALTY = 0.5
# The normal quantile for an 80% interval.
_INTERVAL_Z = 1.28


@dataclass(frozen=True)
class _Calendar:
    """Model terms shared by all agencies. Months are indexed from year 0."""

    last_month: int
    future_shape: np.ndarray
    history: pa.Table
    """The ``weight`` and ``exposure`` (seasonal trend x completion) per ``month`` with trips."""
    unloaded_exposure: float


def _month_index(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def agency_spend_forecast(
    trips: DataFrame, months: int = 6, as_of: date | None = None
) -> DataFrame:
    """Forecast each agency's monthly cost for ``months`` months after the month of ``as_of``.

    ``as_of`` defaults to the last month before trip volume drops off. ``trips`` must include
    ``loaded_at``. Variants of an agency name are merged under the most frequent spelling.
    ``low_cost`` and ``high_cost`` bound an 80% prediction interval, and ``unloaded_cost`` estimates
    the cost of past trips that have not been loaded yet.
    """
    monthly_totals = materialize(
        trips.filter(F.isnotnull("start_date"))
        .groupBy(
            "agency_name",
            _month_index("start_date").alias("month"),
            _month_index("loaded_at").alias("load_month"),
        )
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("cost"))
        .withColumn("agency", fold("agency_name"))
    )
    calendar = _fit_calendar(monthly_totals, months, as_of)
    name_counts = monthly_totals.groupBy("agency", "agency_name").agg(
        F.sum("trips").alias("trips")
    )
    canonical_names = dedup_first(
        name_counts, ["agency"], ranking_order("trips", "agency_name")
    )

    forecast_steps = F.posexplode(F.lit(calendar.future_shape.tolist())).alias(
        "ahead", "shape"
    )
    month = F.col("ahead") + (calendar.last_month + 1)
    expected_cost = F.col("level") * F.col("shape")
    margin = _INTERVAL_Z * F.sqrt(F.col("variance") * F.col("shape"))
    metrics = {
        "forecast_cost": expected_cost,
        "low_cost": F.greatest(expected_cost - margin, F.lit(0.0)),
        "high_cost": expected_cost + margin,
        "unloaded_cost": F.col("level") * calendar.unloaded_exposure,
    }
    return (
        _fit_agency_levels(monthly_totals, calendar.history)
        .join(canonical_names, "agency")
        .select("*", forecast_steps)
        .select(
            "agency_name",
            F.add_months(F.lit("0001-01-01"), month - 12).alias("forecast_month"),
            *(metric.cast(SUM_TYPE).alias(name) for name, metric in metrics.items()),
        )
    )


def _fit_agency_levels(monthly_totals: DataFrame, history: pa.Table) -> DataFrame:
    """Estimate each agency's ``level`` and ``variance`` per unit of the seasonal trend factor.

    The level is weighted cost over weighted exposure, including months the agency had no trips.
    """
    weights = history["weight"].to_numpy()
    total_exposure = float(weights @ history["exposure"].to_numpy())
    level = F.expr("sum(weight * cost)") / total_exposure
    sum_squares = F.expr("sum(weight / exposure * cost * cost)")
    variance = (
        F.greatest(sum_squares - level * level * total_exposure, F.lit(0.0))
        / weights.sum()
    )
    return (
        monthly_totals.groupBy("agency", "month")
        .agg(F.sum("cost").cast("double").alias("cost"))
        .join(monthly_totals.sparkSession.createDataFrame(history), "month")
        .groupBy("agency")
        .agg(level.alias("level"), variance.alias("variance"))
    )


def _fit_calendar(
    monthly_totals: DataFrame, horizon: int, as_of: date | None
) -> _Calendar:
    """Fit the shared terms on the driver, collecting only one row per start and load month."""
    totals = monthly_totals.groupBy("month", "load_month").agg(
        F.sum("trips"), F.sum("cost").cast("double")
    )
    start_months, load_months, trip_counts, costs = map(
        np.array, zip(*totals.collect() or [(0, 0, 1, 0.0)])
    )
    months, month_indices = np.unique(start_months, return_inverse=True)
    volumes = np.bincount(month_indices, trip_counts)

    last_month = (
        as_of.year * 12 + as_of.month - 1
        if as_of
        else _last_high_volume_month(start_months, trip_counts)
    )
    distances = np.abs(months - last_month)
    volume_threshold = _SPARSE_MONTH_THRESHOLD * _typical_monthly_volume(volumes)
    recency = 0.5 ** ((distances - distances.min()) / _HALF_LIFE_MONTHS)
    weights = recency * volumes**2.0 / (volumes**2.0 + volume_threshold**2)

    ages = np.maximum(_last_high_volume_month(load_months, trip_counts) - months, 0)
    delays = np.clip(load_months - start_months, 0, ages[month_indices])
    weighted_counts = trip_counts * weights[month_indices]
    completion = _estimate_completion_factors(
        delays,
        ages[month_indices],
        weighted_counts,
        _SPARSE_MONTH_THRESHOLD * volume_threshold,
    )[ages]

    month_offsets = (
        np.concatenate([months, last_month + 1 + np.arange(horizon)]) - last_month
    )
    seasonal_trend = _fit_seasonal_trend(
        month_offsets, np.bincount(month_indices, costs) / completion, weights
    )
    past_factors, future_factors = np.split(seasonal_trend, [-horizon])
    history = pa.table(
        {"month": months, "weight": weights, "exposure": past_factors * completion}
    )
    relative_volume = np.minimum(
        volumes / completion / _typical_monthly_volume(volumes), 1
    ) * (months <= last_month)
    return _Calendar(
        last_month,
        future_factors,
        history,
        float(past_factors * relative_volume @ (1 - completion)),
    )


def _typical_monthly_volume(volumes: np.ndarray) -> float:
    """Return the volume-weighted mean number of trips per month."""
    return float(np.average(volumes, weights=volumes))


def _last_high_volume_month(months: np.ndarray, trip_counts: np.ndarray) -> int:
    """Return the end of the period with the most cumulative trips above the sparse threshold."""
    unique_months, month_indices = np.unique(months, return_inverse=True)
    volumes = np.bincount(month_indices, trip_counts)
    excess = (
        volumes.cumsum()
        - _SPARSE_MONTH_THRESHOLD * _typical_monthly_volume(volumes) * unique_months
    )
    return int(
        unique_months[np.argmax(excess - np.minimum.accumulate(excess - volumes))]
    )


def _estimate_completion_factors(
    delays: np.ndarray, ages: np.ndarray, trip_counts: np.ndarray, min_trips: float
) -> np.ndarray:
    """Estimate the fraction of a month's trips loaded at each age, using the chain-ladder method.

    The development factor from one delay to the next uses only months old enough to have reached
    both, and is damped when those months have fewer than ``min_trips`` trips.
    """
    size = ages.max() + 2
    incremental_counts = np.bincount(delays, trip_counts, size)
    prior_counts = np.cumsum(
        np.bincount(delays + 1, trip_counts, size)
        - np.bincount(ages + 1, trip_counts, size)
    )
    development_factors = 1 + incremental_counts / np.maximum(prior_counts, min_trips)
    return 1 / np.cumprod(development_factors[:0:-1])[::-1]


def _fit_seasonal_trend(
    month_offsets: np.ndarray, costs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return seasonal trend factors for ``month_offsets``; ``costs`` covers the leading entries."""
    years = _TREND_YEARS * np.tanh(month_offsets / (12 * _TREND_YEARS))
    design = np.column_stack([years, np.eye(12)[month_offsets % 12]])
    observed = np.flatnonzero((costs > 0) & (weights > 0))
    if not observed.size:
        return np.ones(len(month_offsets))
    log_costs = np.log(costs[observed])
    weights = weights[observed]
    design -= np.average(design[observed], axis=0, weights=weights)
    penalty = np.diag([_TREND_PENALTY, *[_SEASON_PENALTY] * 12])
    weighted_design_t = design[observed].T * weights
    return np.exp(
        design
        @ np.linalg.solve(
            weighted_design_t @ design[observed] + penalty,
            weighted_design_t @ log_costs,
        )
    )
