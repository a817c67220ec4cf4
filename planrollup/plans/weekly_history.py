"""The weekly report as it would have been published on each day, from the lines imported by then.

Lines are aggregated once to (article, week, month, day of import), and running
totals along the import days give every state that a week has had.  The owning
month's plan has states of its own.  Where the two overlap, the figures are
constant, so they are worked out once per overlap and only then repeated for its
reporting dates; what depends on the date itself comes last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planrollup.functions.dates import utc_date
from planrollup.functions.ratios import as_double
from planrollup.operators import kpis
from planrollup.operators.aggregates import aggregate
from planrollup.plans.weekly import WEEK_KEYS, revenue_run_rate, weekly_aggs, weekly_measures, whole_weekly_inputs
from planrollup.schema import WEEKLY_SUMMARY_COLUMNS
from planrollup.session import checkpoint_root


def _states(totals: DataFrame, keys: list[str], running: dict[str, Column], last: dt.date) -> DataFrame:
    """Each group's state after each of its import days ``known``, and until which day it holds.

    Rows of one group and day all get the day's state; only the last of them
    lasts until the day itself or longer, and stays.
    """
    order = Window.partitionBy(*keys).orderBy("known")
    until = F.coalesce(F.date_sub(F.lead("known").over(order), 1), F.lit(last)).alias("until")
    so_far = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = totals.select(*keys, "known", until, *[c.over(so_far).alias(name) for name, c in running.items()])
    return states.where(F.col("until") >= F.col("known"))


def weekly_history_backfill(
    plan: DataFrame, *, year: int, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """The weekly report of every day from ``first`` to ``last``, with its date in ``as_of``.

    A day knows the lines whose UTC date of import is not later; a day x
    """
    first = first or dt.date(year, 1, 1)
    last = last or dt.date(year, 12, 31)
    known = F.greatest(utc_date("loaded_at"), F.lit(first)).alias("known")
    lines = whole_weekly_inputs(plan.where(utc_date("loaded_at") <= F.lit(last)), year, known)
    aggs = weekly_aggs()
    checkpoint_root(plan.sparkSession)
    fine = aggregate(lines, ["sku", "week", "month", "known"], aggs).checkpoint(eager=True)

    merge = {"sum": F.sum, "min": F.min}
    running = {a.name: merge[a.merge](a.name) for a in aggs}
    weeks = _states(fine, WEEK_KEYS, running, last)
    plans = ["margin_plan", "revenue_plan"]
    months = _states(
        fine,
        ["sku", "month"],
        {f"{c}_month": F.sum(c) for c in plans},
        last,
    ).select(
        F.col("sku").alias("_sku"),
        F.col("month").alias("_month"),
        F.col("known").alias("_known"),
        F.col("until").alias("_until"),
        *[as_double(f"{c}_month").alias(f"{c}_month") for c in plans],
    )
    overlap = (
        (F.col("sku") == F.col("_sku"))
        & (F.col("owning_month") == F.col("_month"))
        & (F.col("_known") <= F.col("until"))
        & (F.col("known") <= F.col("_until"))
    )
    steady = weeks.join(months, overlap, "left")
    dates = F.sequence(F.greatest("known", "_known"), F.least("until", "_until")).alias("_dates")
    figures = kpis.undated_kpis_week(weekly_measures(steady, *[f"{c}_month" for c in plans], dates))

    daily = figures.withColumn("as_of", F.explode("_dates"))
    as_of = F.col("as_of")
    elapsed = F.col("revenue_plan") * F.dayofmonth(as_of) / F.dayofmonth(F.last_day(as_of))
    dated = daily.withColumn("runrate_2", revenue_run_rate(F.col("month"), F.month(as_of), elapsed))
    report = kpis.dated_kpis_week(dated).withColumns({"year": F.lit(year), "revenue_cum_total": F.col("revenue_forecast")})
    return report.select("as_of", *WEEKLY_SUMMARY_COLUMNS)
