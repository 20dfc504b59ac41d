"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(18, 2)
MEAN_TYPE = DecimalType(20, 2)
SUM_TYPE = DecimalType(30, 2)


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(SUM_TYPE)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient truncated toward zero, as a long."""
    return F.call_function("div", dividend, divisor)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return cents * F.lit(Decimal("0.01"))


def mean_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, half away from zero, or null if ``count`` is 0.

    Spark's decimal ``avg`` and ``/`` round to an intermediate scale first, which turns a true
    mean of 0.00499975 into 0.01. Integer division avoids this double rounding.
    """
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    cents = integer_divide(total * 200 + rounding_offset, F.nullifzero(count) * 2)
    return from_cents(cents).cast(MEAN_TYPE)
