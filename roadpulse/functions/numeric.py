"""Numeric helpers: NaN handling and the dashboard's rounding rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so averages, maxima and distinct counts skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def present(c: Column | str) -> Column:
    """True when a value is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def rint_round(c: Column | str, digits: int) -> Column:
    """Round as rint(x * 10^d) / 10^d: half to even on the scaled value.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal value,
    so 0.25 and 1.015 would come out differently from the dashboard's figures.
    """
    col = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
