"""Numeric expressions that handle nulls, NaN, infinities and division by zero."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    floor,
    format_string,
    least,
    lit,
    log,
    rint,
    signum,
    try_divide,
    when,
)

# Sentinels substituted before taking the log: one for zero, one for negative or null values.
LOG_OF_ZERO = 0.1
LOG_OF_NEGATIVE = 0.01


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities. Spark sorts NaN above infinity, so one comparison covers both."""
    return F.abs(value) < math.inf


def finite(name: str) -> Column:
    """Replace NaN and infinities with null in the named column."""
    return expr(
        f"CASE WHEN abs(`{name}`) < double('inf') THEN `{name}` END AS `{name}`"
    )


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))


def safe_log(value: Column) -> Column:
    """Compute the natural log, using one small sentinel for zero and another for negative or null values."""
    return log(
        when(value > 0, value).when(value == 0, LOG_OF_ZERO).otherwise(LOG_OF_NEGATIVE)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the result is undefined or not finite."""
    result = try_divide(numerator, denominator)
    return when(is_finite(result), result)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def bin_index(value: Column, low: float, high: float, bins: int) -> Column:
    """Return the equal-width bin index within [low, high], or null if out of range. The last bin includes ``high``."""
    index = (
        least(floor((value - low) * bins / (high - low)), lit(bins - 1))
        if high > low
        else lit(0)
    )
    return when(value.between(low, high), index.cast("int"))


def normal_density(x: Column, mean: Column | float, stddev: float) -> Column:
    """Evaluate the normal probability density function at ``x``."""
    z = (x - mean) / stddev
    return exp(-0.5 * z * z) / (stddev * math.sqrt(2 * math.pi))


def format_four_decimals(value: Column) -> Column:
    """Format a value as a string correctly rounded to four decimal places, regardless of locale.

    Java rounds a double's shortest decimal representation half up, so 0.00015, which is stored as 0.000149999...,
    would become 0.0002. Dekker's split recovers the rounding error from scaling by 10,000, and the sign of that
    error breaks these apparent ties.
    """
    magnitude = F.abs(value)
    scaled = magnitude * 1e4
    split_product = magnitude * float(2**27 + 1)
    high_part = split_product - (split_product - magnitude)
    error = (high_part * 1e4 - scaled) + (magnitude - high_part) * 1e4
    rounded = rint(
        when(scaled % 1 == 0.5, scaled + signum(error) / 2).otherwise(scaled)
    )
    return format_string(
        "%.4f", when(magnitude < 1e11, signum(value) * rounded / 1e4).otherwise(value)
    )
