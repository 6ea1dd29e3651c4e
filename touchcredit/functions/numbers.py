"""Lenient number parsing and exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.functions.text import strip_ws

# A plain decimal literal: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_TRUE_WORDS = ("true", "yes", "y", "1")


def plain_number(text: Column) -> Column:
    """The stripped text when it is a plain decimal literal, else NULL."""
    stripped = strip_ws(text)
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped)


def decimal_or_zero(text: Column, precision: int = 18, scale: int = 4) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places; anything else is 0."""
    dtype = T.DecimalType(precision, scale)
    return F.coalesce(plain_number(text).try_cast(dtype), F.lit(Decimal(0)).cast(dtype))


def is_true_flag(text: Column) -> Column:
    """Lenient truth test: true/yes/y/1 in any case, or a finite number equal to 1."""
    clean = F.lower(strip_ws(text))
    numeric_one = plain_number(text).try_cast(T.DecimalType(38, 18)) == F.lit(1)
    return F.coalesce(clean.isin(*_TRUE_WORDS) | F.coalesce(numeric_one, F.lit(False)), F.lit(False))


def positive_number(text: Column) -> Column:
    """True when the text is a plain decimal literal greater than zero."""
    # Read off the digits, since a tiny number would become 0 as a double.
    digits = F.regexp_replace(plain_number(text), "[eE].*", "")
    return F.coalesce(~digits.startswith("-") & digits.rlike("[1-9]"), F.lit(False))


def exact_ratio(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """numerator / denominator rounded half away from zero, NULL unless the denominator is positive.

    Spark's decimal division keeps only a few places, so rounding its result would
    round twice. Instead the exact quotient is truncated to ``places + 1`` digits with
    integral division (``div``), then rounded once: truncation never changes the digit
    that decides the rounding. The quotient must stay below about 9e13.
    """
    shifted = numerator * F.lit(Decimal(10 ** (places + 1)))
    truncated = F.call_function("div", shifted, denominator)
    scaled = truncated.cast(T.DecimalType(20, 0)) * F.lit(Decimal(1).scaleb(-(places + 1)))
    rounded = F.round(scaled, places).cast(T.DecimalType(38, places))
    return F.when(denominator > 0, rounded)


def weight_from_units(units: Column) -> Column:
    """A weight held as an integer count of 1e-18 units, as decimal(19,18)."""
    return (units.cast(T.DecimalType(19, 0)) * F.lit(Decimal(1).scaleb(-18))).cast(T.DecimalType(19, 18))


def decimal_from_units(units: Column, places: int) -> Column:
    """A whole number of 10^-places as a decimal with that many places, exactly.

    Multiplying would cost digits beyond 38, so the point is set into the digits.
    """
    digits = F.abs(units).cast("string")
    digits = F.lpad(digits, F.greatest(F.length(digits), F.lit(places + 1)), F.lit("0"))
    text = F.concat(F.when(units < 0, "-").otherwise(""), F.substring(digits, F.lit(1), F.length(digits) - places), F.lit("."), F.right(digits, F.lit(places)))
    return text.cast(T.DecimalType(38, places))


def position_weight_units(touch_order: Column, total_touches: Column) -> Column:
    """U-shaped weight in 1e-18 units: 1 alone, 0.5 each of two, else 0.4 / 0.2/(n-2) / 0.4."""
    n = total_touches
    middle = n - F.lit(2)
    middle_units = F.call_function("div", F.lit(400000000000000000) + middle, F.lit(2) * middle)
    return (
        F.when(n == 1, F.lit(1000000000000000000))
        .when(n == 2, F.lit(500000000000000000))
        .when((touch_order == 1) | (touch_order == n), F.lit(400000000000000000))
        .otherwise(middle_units)
    ).cast("bigint")


def linear_weight_units(total_touches: Column) -> Column:
    """1/n in 1e-18 units, rounded half away from zero."""
    n = total_touches.cast("bigint")
    return F.call_function("div", F.lit(2000000000000000000) + n, F.lit(2) * n)
