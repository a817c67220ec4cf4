"""Aggregate expressions of the two reports, as mergeable sums, counts and minima.

Every measure is aggregated exactly (decimal sums, integer counts) and only
converted to double when a ratio is taken, which keeps totals independent of
partitioning and row order.  Means are carried as a total and a count, so a
partial aggregate on each executor can be merged after the shuffle; a hot
article holding a large share of the lines therefore never reaches one task as
raw rows.

The aggregates are defined as ``(name, expression, merge)`` triples, so that a
report can aggregate once to a fine grain and roll that small table up.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planrollup.functions.ratios import as_double, mean_of
from planrollup.functions.reuse import reuse_for_names


@dataclass(frozen=True)
class Agg:
    """One aggregate column: how to compute it from rows and how to merge partials."""

    name: str
    expr: Column
    merge: str = "sum"

    def first(self) -> Column:
        return self.expr.alias(self.name)

    def merged(self) -> Column:
        fn = {"sum": F.sum, "min": F.min, "max": F.max}[self.merge]
        return fn(self.name).alias(self.name)


@reuse_for_names
def positive(c: str) -> Column:
    return F.when(F.col(c) > 0, F.col(c))


@reuse_for_names
def nonzero(c: str) -> Column:
    return F.when(F.col(c) != 0, F.col(c))


def mean_parts(name: str, values: Column) -> list[Agg]:
    """Total and count of the non-NULL ``values``; their quotient is the mean."""
    return [Agg(f"{name}__total", F.sum(values)), Agg(f"{name}__n", F.count(values))]


@reuse_for_names
def finish_mean(name: str) -> Column:
    return mean_of(F.col(f"{name}__total"), F.col(f"{name}__n")).alias(name)


@reuse_for_names
def forecast_revenue_total(orders: str = "orders_fact", buyout: str = "buyout") -> Column:
    """Σ order value × buyout rate, multiplied row by row; divide by 100 after the sum."""
    return F.sum(F.col(orders) * F.col(buyout))


def finish_forecast_revenue(total: Column) -> Column:
    return as_double(total) / F.lit(100.0)


def weighted_cost_parts(stock: str, cost: str, name: str = "sebes") -> list[Agg]:
    """Σ cost × stock and Σ stock over rows with positive stock."""
    weight = F.when(F.col(stock) > 0, F.col(stock))
    return [
        Agg(f"{name}__cost_x_stock", F.sum(F.col(cost) * weight)),
        Agg(f"{name}__stock", F.sum(weight)),
    ]


@reuse_for_names
def finish_weighted_cost(name: str = "sebes") -> Column:
    """Stock-weighted unit cost; 0 when no row has stock."""
    stock = as_double(F.col(f"{name}__stock"))
    return F.when(stock > 0, as_double(F.col(f"{name}__cost_x_stock")) / stock).otherwise(
        F.lit(0.0)
    )


@dataclass(frozen=True)
class RunRateFactor:
    """Share of the reporting month elapsed, as a numerator and a denominator.

    The monthly report counts through yesterday (the day number of ``as_of``
    minus one day); the weekly report counts through today.  Both divide by the
    length of ``as_of``'s month, and the same factor applies to every month.
    """

    numerator: int
    denominator: int

    @classmethod
    def through_yesterday(cls, as_of: dt.date) -> RunRateFactor:
        yesterday = as_of - dt.timedelta(days=1)
        return cls(yesterday.day, calendar.monthrange(as_of.year, as_of.month)[1])

    @classmethod
    def through_today(cls, as_of: dt.date) -> RunRateFactor:
        return cls(as_of.day, calendar.monthrange(as_of.year, as_of.month)[1])

    def apply(self, c: Column) -> Column:
        return as_double(c) * F.lit(self.numerator) / F.lit(self.denominator)


def aggregate(df: DataFrame, keys: list[str], aggs: Sequence[Agg]) -> DataFrame:
    return df.groupBy(*keys).agg(*[a.first() for a in aggs])
