"""Guarded ratios used by every KPI of both reports.

``ratio(n, d)`` is ``n / d`` when ``d > 0`` and 0 otherwise: a zero, negative or
NULL denominator gives 0, while a NULL numerator over a positive denominator
stays NULL.  Both operands are converted to double first, so exact decimal
totals are divided once, in floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from planrollup.functions.reuse import reuse_for_names


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@reuse_for_names
def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


@reuse_for_names
def ratio(n: Column | str, d: Column | str) -> Column:
    num, den = as_double(n), as_double(d)
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def mean_of(total: Column, count: Column) -> Column:
    """A mean kept as an exact total and a count; NULL when the count is 0."""
    return F.when(count > 0, as_double(total) / count.cast("double"))
