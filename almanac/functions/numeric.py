"""Numeric expressions with well-defined results for nulls, NaN and degenerate input."""

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def is_positive(value: Column) -> Column:
    """Check whether ``value`` is finite and greater than zero. Null input returns false."""
    return F.coalesce((value > 0) & (value < math.inf), F.lit(False))


def flag_above(value: Column, threshold: float, *, missing: int | None = 0) -> Column:
    """Return 1 if ``value`` exceeds ``threshold``, ``missing`` if it is null, else 0. NaN exceeds every threshold."""
    return F.coalesce((value > threshold).cast("int"), F.lit(missing))


def band(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``. With width 10, 29 maps to 20 and -1 to -10."""
    floored = F.floor(value)
    return floored - F.pmod(floored, F.lit(width))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def pearson(x: Column, y: Column, *, nulls: Literal["zero", "skip"] = "zero") -> Column:
    """Compute the Pearson correlation as an aggregate. Return null if either column is constant.

    ``nulls="zero"`` treats nulls as 0, matching ``DataFrame.corr``. ``"skip"`` excludes rows with a null.
    """
    if nulls not in ("zero", "skip"):
        raise ValueError(f"nulls must be 'zero' or 'skip', not {nulls!r}")
    if nulls == "zero":
        x = F.coalesce(x, F.lit(0))
        y = F.coalesce(y, F.lit(0))
    else:
        x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    # Detect constant columns with min/max, since merging partial variances introduces floating-point error.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, F.when(F.isnan(corr), corr).otherwise(clamp(corr, -1, 1)))
