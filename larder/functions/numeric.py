"""Exact decimal rounding and null-propagating sums as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant for IEEE doubles: 2**27 + 1.
_SPLITTER = 134217729.0


def round2(c: Column | str) -> Column:
    """Nearest multiple of 0.01 to the exact binary value, exact ties to even.

    ``x * 100`` is rounded by the floating-point product, which can land exactly
    on a half when the exact product is just below or above it (2.675 is
    stored as 2.67499...).  The error of that product is recovered with
    Dekker's exact multiplication and decides such cases; true ties go to even.
    """
    x = F.col(c) if isinstance(c, str) else c
    y = x * F.lit(100.0)
    t = x * F.lit(_SPLITTER)
    hi = t - (t - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - y) + lo * F.lit(100.0)
    fl = F.floor(y).cast("double")
    half = (y - fl) == F.lit(0.5)
    k = (
        F.when(half & (err > 0), fl + F.lit(1.0))
        .when(half & (err < 0), fl)
        .otherwise(F.rint(y))
    )
    big = F.abs(x) >= F.lit(1e15)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(big, x).otherwise(k / F.lit(100.0))


def exact_sum2(c: Column | str) -> Column:
    """Exact sum of values that already are multiples of 0.01, as a double.

    The values are summed as decimals, so the order of addition cannot change
    the total.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.sum(x.cast("decimal(38,2)")).cast("double")


def guarded_sum2(c: Column | str, rows: Column | None = None) -> Column:
    """Exact sum that is null when any summed value is null."""
    x = F.col(c) if isinstance(c, str) else c
    n_rows = F.count(F.lit(1)) if rows is None else rows
    return F.when(F.count(x) == n_rows, exact_sum2(x))
