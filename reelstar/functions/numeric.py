"""Exact means rounded half away from zero.

``round(avg(x), 2)`` in Spark rounds twice: ``avg`` of a decimal keeps a few
extra places (rounded), or is a double for integers, and then ``round`` rounds
again, so 5.004999... can become 5.01.  These helpers keep the sum and the
non-NULL count as exact integers and round once:

    hundredths = sign(S) * ((2 * 100 * |S| / 10^k + N) div (2 * N))

where ``S`` is the sum in units of ``10^-k`` and ``N`` the count.  Sums and
counts are ordinary aggregates, so they combine map-side and can be weighted
(multiplied by a row multiplicity) before the final division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def scaled_sum(value: Column, scale: int, weight: Column | None = None) -> Column:
    """Sum of ``value * 10^scale`` (an integer) times an optional weight, as decimal(38,0)."""
    units = (value * F.lit(10 ** scale)).cast(WIDE) if scale else value.cast(WIDE)
    if weight is not None:
        units = (units * weight.cast(WIDE)).cast(WIDE)
    return F.sum(units).cast(WIDE)


def nonnull_count(value: Column, weight: Column | None = None) -> Column:
    """Number of non-NULL values, optionally weighted, as decimal(38,0)."""
    one = F.when(value.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast(WIDE)
    if weight is not None:
        one = (one * weight.cast(WIDE)).cast(WIDE)
    return F.sum(one).cast(WIDE)


def rounded_mean(total: Column, count: Column, scale: int, precision: int = 38) -> Column:
    """Mean of ``total / 10^scale`` over ``count``, rounded once to 2 places.

    ``total`` and ``count`` are exact integers (see :func:`scaled_sum`,
    :func:`nonnull_count`).  NULL when the count is 0 or NULL.
    """
    s = total.cast(WIDE)
    n = count.cast(WIDE)
    factor = 10 ** (2 - scale) if scale <= 2 else None
    if factor is None:
        raise ValueError("scale above 2 is not supported")
    numerator = (F.abs(s) * F.lit(2 * factor).cast(WIDE) + n).cast(WIDE)
    divisor = (n * F.lit(2).cast(WIDE)).cast(WIDE)
    # integer division without a detour through a rounded decimal quotient
    hundredths = ((numerator - numerator % divisor).cast(WIDE) / divisor).cast(WIDE)
    signed = F.when(s < 0, -hundredths).otherwise(hundredths)
    out = (signed.cast(f"decimal({precision},0)") / F.lit(100)).cast(f"decimal({precision},2)")
    return F.when(n > 0, out)


def exact_mean_2(value: Column, scale: int, precision: int = 38) -> Column:
    """Aggregate: exact mean of a decimal or integer column, rounded to 2 places."""
    return rounded_mean(scaled_sum(value, scale), nonnull_count(value), scale, precision)
