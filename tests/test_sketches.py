"""Test sketch estimates against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from tripledger.plans import sketches

DATA_SETS = ["sample_data", "odd_data", "empty_data"]


def assert_travelers_estimated(estimates, trips) -> None:
    names = defaultdict(list)
    for agency, year, name in trips:
        for group in (
            ("year", agency, year),
            ("agency", agency, None),
            ("all", None, None),
        ):
            names[group].append(name)
    estimates_by_group = {tuple(row[:3]): row for row in estimates.collect()}
    assert estimates_by_group.keys() == names.keys()
    for group, row in estimates_by_group.items():
        exact_count = len(set(names[group]))
        assert row.trip_count == len(names[group])
        assert row.traveler_estimate >= 1
        assert abs(row.traveler_estimate - exact_count) <= max(0.05 * exact_count, 2)


def assert_quantiles_estimated(estimates, payments) -> None:
    amounts = defaultdict(list)
    for payment_type, amount in sorted(payments, key=lambda payment: payment[1]):
        amounts[payment_type].append(amount)
    estimates_by_type = {
        payment_type: stats for payment_type, *stats in estimates.collect()
    }
    assert estimates_by_type.keys() == amounts.keys()
    for payment_type, (count, *quantiles) in estimates_by_type.items():
        assert count == len(amounts[payment_type])
        for percentile, value in zip((50, 90, 99), quantiles, strict=True):
            min_rank = bisect_left(amounts[payment_type], value) + 1
            max_rank = bisect_right(amounts[payment_type], value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= math.ceil(percentile * count / 100)
                <= max_rank + tolerance
            )


def assert_routes_estimated(estimates, legs) -> None:
    exact_counts = Counter(map(tuple, legs))
    max_error = 0.001 * len(legs)
    estimates_by_route = {
        (origin, destination): count
        for origin, destination, count in estimates.collect()
    }
    assert {
        route for route, count in exact_counts.items() if count >= 2 * max_error
    } <= estimates_by_route.keys()
    for route, estimate in estimates_by_route.items():
        assert exact_counts[route] >= max_error
        assert abs(estimate - exact_counts[route]) <= max_error


@pytest.fixture
def many(spark):
    """Return far more rows than any of the sketches can represent exactly."""
    return spark.range(300_000, numPartitions=20)


def test_traveler_estimates_beyond_sketch_capacity(many):
    trips = many.selectExpr(
        "string(id % 2) AS agency_name",
        "make_date(2020 + id % 3, 1, 1) AS start_date",
        "string(id % 100003) AS traveler_name",
    )
    trip_rows = trips.selectExpr(
        "agency_name", "year(start_date)", "traveler_name"
    ).collect()
    sketches_df = sketches.traveler_sketches(trips)
    assert_travelers_estimated(
        sketches.estimate_distinct_travelers(sketches_df), trip_rows
    )


def test_quantiles_of_amounts_exceeding_double_precision(many):
    amount = "CAST(9000000000000000.01 + id * 7919 % 300007 * 0.03 AS decimal(18,2)) AS amount"
    payments = many.selectExpr("'one' AS payment_type", amount)
    assert_quantiles_estimated(
        sketches.estimate_payment_quantiles(payments), payments.collect()
    )


def test_frequent_routes_in_long_tailed_distribution(many):
    # Frequent route n has about 6n legs, so counts fall on both sides of the thresholds.
    origin = "IF(id % 3 = 0, '1:' || int(sqrt(id * 7919 % 300007) / 3), string(id)) AS origin"
    legs = many.selectExpr(origin, "'𝒜' AS destination")
    estimates = sketches.estimate_frequent_routes(legs)
    assert estimates.count() > 50
    assert_routes_estimated(estimates, legs.collect())
