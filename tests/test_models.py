"""Test models for holdout accuracy and against inputs with known results."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, create_raw_df, collect_sorted_rows
from tripledger.models import (
    anomalies,
    forecast,
    segments,
    topics,
    transport_mode,
    trip_cost,
)
from tripledger.plans.silver import clean_payments, clean_trips
from tripledger.queries import models
from tripledger.queries.support import read_silver
from tripledger.schema import LEGS, PAYMENTS, TRIPS

VALID_COST_TRIPS_SQL = (
    "FROM silver_trips WHERE start_date <= end_date AND total_amount > 0"
)

# Maps each model to its key columns and a SQL query for the expected keys.
COVERAGE = {
    "trip_cost_model": (
        ["trip_id"],
        f"SELECT trip_id {VALID_COST_TRIPS_SQL} AND start_date >= '2025-07-01'",
    ),
    "transport_mode_model": (
        ["row_id", "known_mode"],
        """SELECT row_id, @fold(transport_mode) FROM silver_legs
        WHERE transport_mode IS NULL OR loaded_at >= '2025-07-01'""",
    ),
    "traveler_segments": (
        ["agency_name", "traveler_name", "trip_count"],
        """SELECT agency_name, traveler_name, count(*) FROM silver_trips
        WHERE traveler_name <> 'NOME RESERVADO' GROUP BY ALL""",
    ),
    "payment_anomaly_scores": (["row_id"], "SELECT row_id FROM silver_payments"),
}
PREDICTION_COLUMNS = (
    "predicted_amount",
    "predicted_mode",
    "segment_no",
    "anomaly_score",
)


def test_trip_profiles_do_not_depend_on_amounts(spark, odd_data):
    trips = read_silver(spark, odd_data, TRIPS)
    legs = read_silver(spark, odd_data, LEGS)
    amounts = {
        name: F.lit(Decimal(1)) for name in trips.columns if name.endswith("_amount")
    }
    before, after = (
        collect_sorted_rows(
            trip_cost.trip_profiles(df, legs), "trip_id", *trip_cost.PROFILE_COLUMNS
        )
        for df in (trips, trips.filter("total_amount > 0").withColumns(amounts))
    )
    assert before and before == after


def test_cost_model_trains_on_single_trip(spark, tmp_path):
    columns = "trip_id agency_name start_date end_date other_amount"
    trips = clean_trips(
        create_raw_df(spark, TRIPS, columns, ["x", "A", "1/1/2025", "1/1/2025", "12"])
    )
    legs = create_df(
        spark, "trip_key bigint, transport_mode string, destination_state string", []
    )
    examples = trip_cost.trip_profiles(trips, legs)
    path = str(tmp_path / "model")
    assert not trip_cost.train(examples.limit(0), path)
    assert collect_sorted_rows(trip_cost.score(examples, None)) == [("x", 12, None)]
    assert trip_cost.train(examples, path)
    assert collect_sorted_rows(trip_cost.score(examples, path)) == [
        ("x", 12, pytest.approx(12, rel=1e-11))
    ]


def test_mode_model_beats_majority_class_baseline_on_holdout(spark, sample_data):
    scored = (
        models.transport_mode_model(spark, sample_data)
        .dropna(subset="known_mode")
        .collect()
    )
    accuracy = np.mean([row.known_mode == row.predicted_mode for row in scored])
    assert (
        accuracy
        > max(Counter(row.known_mode for row in scored).values()) / len(scored) + 0.25
    )


def test_mode_prediction_uses_most_specific_confident_rule(spark):
    columns = " ".join([*transport_mode.ROUTE_COLUMNS, "transport_mode"])
    training_rows = [
        *[("Ilha", "N", "Cais", "N", "Fluvial")] * 5,
        *[("Alto", "N", "Vale", "N", "Carro")] * 20,
        *[("Alto", "N", "Pico", "S", "Aéreo")] * 30,
        ("Vale", "N", "Cais", "N", "Trem"),
    ]
    rules = transport_mode.learn_rules(
        create_raw_df(spark, LEGS, columns, *training_rows)
    )
    expected = {
        ("CAIS", "N", "Ilha ", "N"): "fluvial",
        ("Vale", "N", "Cais", "N"): "carro",
        ("New", "W", "Other", "W"): "carro",
        (None, None, None, None): "aereo",
    }
    unlabeled_legs = create_raw_df(
        spark, LEGS, columns, *((*route, None) for route in expected)
    )
    predicted = collect_sorted_rows(transport_mode.predict_modes(unlabeled_legs, rules))
    assert [mode for *_, mode in predicted] == list(expected.values())


def test_segments_converge_to_compact_clusters(spark, sample_data):
    travelers = models.traveler_segments(spark, sample_data).collect()
    points = np.log1p(
        [(row.trip_count, row.avg_cost, row.avg_days) for row in travelers]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment_no for row in travelers])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[labels]) ** 2).sum() < 0.4 * (points**2).sum()
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        > 0.95
    )


def test_travelers_with_identical_features_share_a_segment(spark):
    raw_trips = create_raw_df(
        spark, TRIPS, "trip_id agency_name traveler_name", *((n, "A", n) for n in "123")
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    segments.traveler_segments(clean_trips(raw_trips)), "segment_no"
                )
            )
        )
        == 1
    )


FORECAST_INPUT_SCHEMA = "agency_name string, start_date date, loaded_at timestamp_ntz, total_amount decimal(20,2)"


def test_forecast_adjusts_for_late_arriving_data(spark):
    def month_timestamp(offset: int) -> datetime:
        return datetime(2023 + offset // 12, offset % 12 + 1, 5)

    # Spending is flat, but each month's four trips are loaded over the next four months.
    rows = [
        (
            "A" if delay > 1 else "a ",
            month_timestamp(start).date(),
            month_timestamp(start + delay),
            Decimal(100),
        )
        for start in range(24)
        for delay in (1, 2, 3, 4)
        if start + delay <= 24
    ]
    rows.append(("A", date(1925, 1, 1), month_timestamp(3), Decimal(10**6)))
    result = forecast.agency_spend_forecast(
        create_df(spark, FORECAST_INPUT_SCHEMA, rows)
    )
    actual = collect_sorted_rows(
        result, "agency_name", "forecast_month", "forecast_cost", "unloaded_cost"
    )
    assert actual == [("A", date(2025, month, 1), 400, 600) for month in range(1, 7)]

    # One extra trip among 90, arriving years late, may raise the forecast by 1-2%.
    rows.append(("A", date(2024, 6, 1), datetime(2032, 1, 1), Decimal(1)))
    trips = create_df(spark, FORECAST_INPUT_SCHEMA, rows)
    after_late_load = collect_sorted_rows(
        forecast.agency_spend_forecast(trips), "forecast_month", "forecast_cost"
    )
    assert after_late_load == [(row[1], pytest.approx(400, abs=8)) for row in actual]
    april_forecast = forecast.agency_spend_forecast(
        trips, months=1, as_of=date(2025, 3, 31)
    )
    assert collect_sorted_rows(april_forecast, "forecast_month", "forecast_cost") == [
        (date(2025, 4, 1), pytest.approx(400, abs=8))
    ]


def test_topics_recover_synthetic_purposes(spark):
    # Each synthetic reason has a purpose-specific action and object, plus a suffix shared by all purposes.
    purposes = {
        1: (["Consertar", "Instalar", "Calibrar"], ["antenas", "bombas", "geradores"]),
        100: (["Ministrar", "Cursar", "Concluir"], ["álgebra", "redação", "desenho"]),
        10_000: (
            ["Fiscalizar", "Lacrar", "Vistoriar"],
            ["balanças", "viveiros", "barcos"],
        ),
    }
    suffixes = ["", " Saída na véspera.", " Conforme o plano anual."]
    rng = random.Random(7)
    rows = [
        (
            f"{rng.choice(actions)} de {rng.choice(objects)}.{rng.choice(suffixes)}",
            Decimal(cost),
        )
        for cost, (actions, objects) in purposes.items()
        for _ in range(90)
    ]
    rows += [(None, Decimal(0)), ("... 123", Decimal(0))]
    trips = create_df(spark, "reason string, total_amount decimal(20,2)", rows)

    actual = collect_sorted_rows(
        topics.trip_reason_topics(trips, 3), "avg_cost", "trip_count", "keywords"
    )
    assert [row[:2] for row in actual] == [(0, 2), (1, 90), (100, 90), (10_000, 90)]
    assert "antenas" in actual[1][2]
    assert collect_sorted_rows(
        topics.trip_reason_topics(trips.limit(1)), "topic_no", "trip_count"
    ) == [(0, 1)]


def test_rare_high_cost_purpose_gets_separate_topic(spark):
    # Each synthetic reason mentions one of 3,000 random place names.
    rng = random.Random(9)
    places = ["".join(rng.choices("bcdfgjaeiou", k=9)) for _ in range(3_000)]
    purposes = [
        ("Ministrar curso", 5_000, 1),
        ("Vistoriar obra", 5_000, 1),
        ("Socorrer náufragos", 90, 11_000),
    ]
    rows = [
        (f"{purpose} em {rng.choice(places)}.", Decimal(cost))
        for purpose, trip_count, cost in purposes
        for _ in range(trip_count)
    ]
    topics_df = topics.trip_reason_topics(
        create_df(spark, "reason string, total_amount decimal(20,2)", rows), 3
    )
    assert collect_sorted_rows(topics_df, "trip_count", "total_cost") == [
        (90, 990_000),
        (5_000, 5_000),
        (5_000, 5_000),
    ]
    assert (
        topics_df.filter("trip_count = 90")
        .first()
        .keywords.startswith("naufragos, socorrer")
    )


def test_outlier_ranks_first_regardless_of_peer_group_size(spark):
    group_sizes = (1, 5, 19, 20)
    cases = [
        (f"type {n}", 9_000_000 if peer == 0 else 95 + peer)
        for n in group_sizes
        for peer in range(n)
    ]
    payments = [
        (str(key), payment_type, str(paid))
        for key, (payment_type, paid) in enumerate(cases)
    ]
    trips = create_raw_df(
        spark,
        TRIPS,
        "trip_id agency_name other_amount",
        *((p[0], "A", "100") for p in payments),
    )
    payments = create_raw_df(spark, PAYMENTS, "trip_id payment_type amount", *payments)
    scores = anomalies.payment_anomaly_scores(
        clean_payments(payments, keep=["row_id", "paying_agency"]), clean_trips(trips)
    )
    outliers = collect_sorted_rows(
        scores.filter("anomaly_score >= 3"), "amount", "anomaly_score"
    )
    assert outliers == [(9_000_000, pytest.approx(79, rel=0.02))] * len(group_sizes)


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(8)
    payers = [("S", 50), ("L", 5000)] * 100
    normal_payments = [
        (payer, base_amount * rng.uniform(0.8, 1.2)) for payer, base_amount in payers
    ]
    normal_cases = [(payer, paid, paid) for payer, paid in normal_payments]
    anomaly_cases = {
        "high_for_payer": ("S", 5000, 5000),
        "high_for_trip": ("L", 5000, 50),
        "not_stated_on_trip": ("L", 5000, 0),
        "unknown_trip": ("L", 5000, None),
    }
    keyed_cases = [
        (str(n), *case)
        for n, case in enumerate([*anomaly_cases.values(), *normal_cases], start=1)
    ]
    payments = [
        (key, payer, f"{paid:.2f}", "DIÁRIAS") for key, payer, paid, _ in keyed_cases
    ]
    trips = [
        (key, "A", f"{stated:.2f}")
        for key, _, _, stated in keyed_cases
        if stated is not None
    ]

    payments = create_raw_df(
        spark, PAYMENTS, "trip_id paying_agency amount payment_type", *payments
    )
    scores = anomalies.payment_anomaly_scores(
        clean_payments(payments, keep=["row_id", "paying_agency"]),
        clean_trips(
            create_raw_df(spark, TRIPS, "trip_id agency_name per_diem_amount", *trips)
        ),
    )
    assert collect_sorted_rows(
        scores.filter("anomaly_score >= 3"), "row_id", "main_reason"
    ) == list(enumerate(anomaly_cases, start=1))
