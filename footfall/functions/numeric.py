"""Numeric helpers for handling nulls, non-finite values, division by zero and overflow."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    isnan,
    least,
    lit,
    pmod,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def finite(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves null and NaN."""
    return (
        when(value < low, low)
        .when((value > high) & ~isnan(value), high)
        .otherwise(value)
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def multiply_modulo(value: Column, multiplier: int, modulus: int) -> Column:
    """Compute ``value * multiplier`` modulo ``modulus`` exactly, even if the product exceeds 64 bits."""
    factor = multiplier % modulus
    operand_type = "bigint" if factor * modulus < 2**63 else "decimal(19,0)"
    residue = pmod(value, lit(modulus)).cast(operand_type)
    return (residue * lit(factor).cast(operand_type) % modulus).cast("bigint")


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the one-based bin index of a value in ``[low, high]``.

    A value on an inner edge is assigned to the higher bin, and ``high`` to the last bin. If the range
    has zero width, all values are assigned to bin 1.
    """
    bin_index = floor(num_bins * (value - low) / (high - low))
    return (
        when(high > low, least(bin_index, lit(num_bins - 1)) + 1)
        .otherwise(1)
        .cast("int")
    )
