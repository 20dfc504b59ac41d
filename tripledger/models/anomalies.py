"""Anomaly scores for ranking payments.

Each payment is compared with three baselines: payments of the same type, payments of the same type
and payer, and the amount its trip claims for that cost category. Each score is a robust z-score on
a log scale, based on exact quartiles so that outliers do not distort the baseline. Baselines of
small groups are shrunk towards their parent: payer towards type, and type towards all payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.text import fold
from tripledger.operators.joins import salted_join
from tripledger.operators.quantiles import cumulative_counts, quantile
from tripledger.runtime import materialize

# Maps each normalized payment type to the trip amount column it settles.
_CLAIM_COLUMN_BY_PAYMENT_TYPE = {
    "diarias": "per_diem_amount",
    "passagem": "ticket_amount",
    "restituicao": "refund_amount",
    "outros gastos": "other_amount",
}

# Peer count at which a group's baseline and its parent's get equal weight.
_SHRINKAGE_PSEUDOCOUNT = 5
# Most payments match their trip to the cent, so the spread needs a floor to stay away from zero.
_MIN_LOG_SPREAD = 0.25
_IQR_IN_SIGMAS = 1.349
# Minimum score for reporting a reason. Also the score assigned to a payment whose trip is unknown
# or claims no such cost.
_ANOMALY_THRESHOLD = 3.0


def payment_anomaly_scores(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each payment with its three scores, their Euclidean norm and the main reason, if any.

    ``payments`` must include ``row_id`` and ``paying_agency``. Scores are one-sided: an unusually
    small amount is an instalment or an unparseable value, and represents no financial loss.
    """
    features_df = materialize(_add_payment_features(payments, trips))
    joined_df = salted_join(
        features_df, _compute_baselines(features_df), ["peers"], spread_by="row_id"
    )

    def positive_z_score(value_col: str, baseline_col: str) -> Column:
        baseline = F.col(baseline_col)
        return F.greatest(
            (F.col(value_col) - baseline["median"]) / baseline["spread"], F.lit(0.0)
        )

    is_unclaimed = (F.col("amount") > 0) & F.isnull("log_ratio")
    scores = {
        "type_score": positive_z_score("log_amount", "type"),
        "payer_score": positive_z_score("log_amount", "payer"),
        "trip_score": F.when(is_unclaimed, _ANOMALY_THRESHOLD).otherwise(
            positive_z_score("log_ratio", "trip")
        ),
    }
    max_score = F.greatest(*scores)
    main_reason = (
        F.when(max_score < _ANOMALY_THRESHOLD, None)
        .when(max_score == F.col("type_score"), "high_for_type")
        .when(max_score == F.col("payer_score"), "high_for_payer")
        .when(F.col("unknown_trip"), "unknown_trip")
        .when(is_unclaimed, "not_stated_on_trip")
        .otherwise("high_for_trip")
    )
    return joined_df.withColumns(scores).select(
        "row_id",
        "trip_key",
        "paying_agency",
        "payment_type",
        "amount",
        *scores,
        F.hypot(F.hypot("type_score", "payer_score"), "trip_score").alias(
            "anomaly_score"
        ),
        main_reason.alias("main_reason"),
    )


def _add_payment_features(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the ``peers`` group key, ``log_amount`` and ``log_ratio`` of paid to claimed amount."""
    amount_cols = [*_CLAIM_COLUMN_BY_PAYMENT_TYPE.values(), "total_amount"]
    claims = trips.groupBy("trip_key").agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    peer_key = F.struct(
        fold("payment_type").alias("type"), fold("paying_agency").alias("payer")
    )
    claimed_amount = F.coalesce(
        *(
            F.when(F.col("peers.type") == payment_type, F.col(name))
            for payment_type, name in _CLAIM_COLUMN_BY_PAYMENT_TYPE.items()
        ),
        "total_amount",
    )
    return (
        salted_join(payments, claims, ["trip_key"], "left", spread_by="row_id")
        .withColumn("peers", peer_key)
        .select(
            *payments.columns,
            "peers",
            F.isnull("total_amount").alias("unknown_trip"),
            F.log1p("amount").alias("log_amount"),
            (F.log1p("amount") - F.log1p(F.nullifzero(claimed_amount))).alias(
                "log_ratio"
            ),
        )
    )


def _compute_baselines(features_df: DataFrame) -> DataFrame:
    """Return the ``type``, ``payer`` and ``trip`` median and spread for each ``peers`` key."""
    null_string = F.lit(None).cast("string")
    type_key = F.col("peers").withField("payer", null_string)
    global_key = type_key.withField("type", null_string)
    # Baseline name -> (group key, value column, parent baseline to shrink towards).
    baseline_specs = {
        "amounts": (global_key, "log_amount", None),
        "type": (type_key, "log_amount", "amounts"),
        "payer": (F.col("peers"), "log_amount", "type"),
        "ratios": (global_key, "log_ratio", "paid_as_stated"),
        "trip": (type_key, "log_ratio", "ratios"),
    }
    observations = (
        F.struct(
            F.lit(name).alias("view"),
            group_key.alias("group"),
            F.round(value_col, 2).alias("value"),
        )
        for name, (group_key, value_col, _) in baseline_specs.items()
    )
    values = features_df.filter("amount > 0").select(F.inline(F.array(*observations)))
    spread = (quantile("value", 75) - quantile("value", 25)) / _IQR_IN_SIGMAS
    baseline = _baseline_struct(
        quantile("value", 50), F.greatest(spread, F.lit(_MIN_LOG_SPREAD))
    )
    group_stats = materialize(
        cumulative_counts(values, ["view", "group"], "value")
        .groupBy("view", "group")
        .agg(baseline.alias("own"), (F.max("group_rows") - 1).alias("others"))
    )

    baselines = features_df.select("peers").distinct()
    baselines = baselines.withColumn(
        "paid_as_stated", _baseline_struct(F.lit(0.0), F.lit(_MIN_LOG_SPREAD))
    )
    for name, (group_key, _, parent) in baseline_specs.items():
        stats = group_stats.filter(F.col("view") == name).drop("view")
        joined_df = baselines.withColumn("group", group_key).join(
            stats, "group", "left"
        )
        baseline = _shrink_baseline(F.col(parent)) if parent else F.col("own")
        baselines = joined_df.withColumn(name, baseline).drop(*stats.columns)
    return baselines


def _baseline_struct(median: Column, spread: Column) -> Column:
    return F.struct(median.alias("median"), spread.alias("spread"))


def _shrink_baseline(parent: Column) -> Column:
    """Shrink a group's ``own`` baseline towards ``parent``, more strongly for smaller groups."""
    baseline = F.col("own")
    weight = F.col("others") / (F.col("others") + _SHRINKAGE_PSEUDOCOUNT)
    median = weight * baseline["median"] + (1 - weight) * parent["median"]
    spread = baseline["spread"] ** weight * parent["spread"] ** (1 - weight)
    return F.when(F.isnull(baseline), parent).otherwise(
        _baseline_struct(median, spread)
    )
