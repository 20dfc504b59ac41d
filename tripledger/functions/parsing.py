"""Strict parsers for numbers, amounts and dates in string columns. Invalid input never raises.

Values are validated with a regex before casting, because a plain Spark cast also accepts
non-ASCII digits, control characters and partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.money import AMOUNT_TYPE

# Capture groups: sign, integer part, fractional part, exponent.
_NUMBER_PATTERN = r"\A\s*+([+-]?)(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
# Fast paths for common formats, which parse many times faster than the general pattern.
_PLAIN_INTEGER_PATTERN = r"\A\d+\z"
_NO_EXPONENT_PATTERN = r"\A\s*[+-]?\d+(?:\.\d*)?\s*\z"
_PLAIN_AMOUNT_PATTERN = r"\A\d+,\d\d\z"
# Day/month/year. Year 0 is not a valid calendar year.
_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"

_OVERFLOW_DIGITS = 20


def whole_number(cell: Column, integer_type: str = "bigint") -> Column:
    """Parse an integer, truncating toward zero: ``007`` is 7, ``12.7`` is 12 and ``1e3`` is 1000.

    Return null if the value is not numeric or overflows ``integer_type``. The decimal point is
    shifted with string operations, so IDs too long for a double do not lose precision.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(cell, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    significant_digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0))
    num_digits = F.length(significant_digits) - F.length(fraction) + shift
    num_digits = F.least(
        F.greatest(num_digits, F.lit(0)), F.lit(_OVERFLOW_DIGITS)
    ).cast("int")
    return (
        F.when(cell.rlike(_PLAIN_INTEGER_PATTERN), cell)
        .when(cell.rlike(_NO_EXPONENT_PATTERN), F.substring_index(cell, ".", 1))
        .when(
            cell.rlike(_NUMBER_PATTERN),
            F.concat(sign, F.lit("0"), F.rpad(significant_digits, num_digits, "0")),
        )
        .try_cast(integer_type)
    )


def _normalize_decimal_separator(cell: Column) -> Column:
    return F.replace(cell, F.lit(","), F.lit("."))


def is_amount(cell: Column) -> Column:
    """Check whether the value is a number of any magnitude, treating commas as decimal points."""
    return _normalize_decimal_separator(cell).rlike(_NUMBER_PATTERN)


def signed_amount(cell: Column, thousands: str | None = None) -> Column:
    """Parse a decimal amount rounded to cents, half away from zero.

    Return null if the value is not numeric or its magnitude is 10^16 or more. A comma is treated
    as a decimal point, so ``1.234,56`` is invalid unless ``thousands`` specifies the separator to
    strip from values that contain a comma.
    """
    if thousands:
        cell = F.when(cell.contains(","), F.replace(cell, F.lit(thousands))).otherwise(
            cell
        )
    normalized = _normalize_decimal_separator(cell)
    # Extreme exponents overflow or stall the decimal cast, so check the range as a double first.
    magnitude = F.abs(normalized.try_cast("double"))
    bounded_value = F.when(magnitude < 1e-3, F.lit("0")).when(
        magnitude < 1e17, normalized
    )
    return (
        F.when(cell.rlike(_PLAIN_AMOUNT_PATTERN), normalized)
        .when(normalized.rlike(_NUMBER_PATTERN), bounded_value)
        .try_cast(AMOUNT_TYPE)
    )


def day_first_date(cell: Column) -> Column:
    """Parse a day-first date such as ``05/03/2025`` or ``5/3/2025``.

    Return null for other formats and invalid dates.
    """
    year_first = F.array_join(F.reverse(F.split(cell, "/")), "-")
    return F.when(cell.rlike(_DATE_PATTERN), year_first).try_cast("date")
