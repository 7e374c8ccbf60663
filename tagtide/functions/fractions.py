"""Exact ordering by a ratio of counts, avoiding ties caused by floating-point rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMB = 10**18


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an exact sort key for a fraction, where 0 <= numerator <= denominator < 10**18.

    The key holds the first 36 decimal places, enough to distinguish any two such fractions.
    """

    def scale(value: Column) -> Column:
        return value.cast("decimal(18,0)") * F.lit(_LIMB)

    high = F.call_function("div", scale(numerator), denominator)
    low = F.call_function("div", scale(scale(numerator) % denominator), denominator)
    return F.struct(high.alias("high"), low.alias("low"))
