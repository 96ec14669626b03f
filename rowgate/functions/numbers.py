"""Parsing of numeric strings without rounding.

Spark's casts are too permissive for validation: they accept ``1d`` and ``0x1p3`` as doubles and
round ``1.005`` to fit a decimal of scale 2. These functions validate the digits before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_substr,
    replace,
    when,
)

from rowgate.functions.text import regexp_extract_or_null

_NUMERIC = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DIGITS = r"^ *+[+-]?[0-9]++ *+\z"
_ZERO = r"^[ +-]*+[0.]++(?![1-9])"
_MAX_DECIMAL_DIGITS = 38


def is_numeric(text: Column) -> Column:
    """Check for a decimal number with optional sign, exponent and surrounding spaces."""
    return text.rlike(_NUMERIC)


def is_digits(text: Column) -> Column:
    """Check for an integer written without a decimal point or exponent."""
    return text.rlike(_DIGITS)


def decimal_places(text: Column) -> Column:
    """Return the minimum exact scale of a numeric string: 1 for ``2.50``, -2 for ``2.5e3``.

    Returns null if there are no significant digits, as for zero, ``NaN`` and ``Infinity``.
    """
    significant = regexp_substr(text, lit(r"^[ +-]*+[0-9.]*[1-9]"))
    integer_part = regexp_extract(text, r"^[ +-]*+[0-9]*+", 0)
    exponent = regexp_extract_or_null(text, r"[eE](.*)").try_cast("double")
    digits_after_point = length(replace(significant, lit("."))) - length(integer_part)
    return digits_after_point - coalesce(exponent, lit(0.0))


def exact_decimal(text: Column, digits: int, places: int) -> Column:
    """Cast a numeric string to ``decimal(digits, places)``; null if it would round or overflow."""
    trivially_fits = text.rlike(rf"^-?[0-9]++\.?[0-9]{{0,{places}}}\z")
    # The lower bound rejects huge exponents, which the cast would expand to their full digits.
    fits = trivially_fits | decimal_places(text).between(-_MAX_DECIMAL_DIGITS, places)
    return (
        when(fits, text)
        .when(text.rlike(_ZERO), "0")
        .try_cast(f"decimal({digits},{places})")
    )


def finite_double(text: Column) -> Column:
    """Cast a numeric string to the nearest double, returning null if it is not finite."""
    number = text.try_cast("double")
    return when(F.abs(number) < math.inf, number)
