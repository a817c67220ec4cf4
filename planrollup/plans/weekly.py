"""The weekly report: one row per ISO week number and article, against the month's plan.

Plan: pruned scan with the stored-year filter pushed down -> one projection
that parses the day and digit-reads all seventeen measures -> one aggregation
to (sku, week, calendar month), partial before the shuffle -> a window over that
small table adds the month's plan -> roll-up to (week, sku), which keeps the
owning month's -> KPI projection -> global sort.

Published semantics kept on purpose: weeks carry no ISO year (29-31 December
join week 1), a week spanning two months is measured wholly against the lower
month in which the article has rows, weekly stocks add up daily balances, and
every measure loses its minus sign and decimal comma in the digit reading.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planrollup.functions.numbers import digit_reading
from planrollup.functions.ratios import as_double
from planrollup.operators import kpis
from planrollup.operators.aggregates import (
    Agg,
    RunRateFactor,
    aggregate,
    finish_forecast_revenue,
    finish_mean,
    finish_weighted_cost,
    mean_parts,
    nonzero,
    weighted_cost_parts,
)
from planrollup.operators.prepare import add_calendar, filter_year, normalize_digits_only, read_together
from planrollup.schema import MEASURES, NUMERIC_MEASURES, WEEKLY_SUMMARY_COLUMNS

WEEK_KEYS = ["week", "sku"]


def weekly_inputs(plan: DataFrame, year: int, *others: Column) -> DataFrame:
    """Lines of stored year ``year`` with date, ISO week, calendar month and digit readings, and ``others`` as they are."""
    scoped = filter_year(plan, year).select("sku", "date_text", *MEASURES, *others)
    return normalize_digits_only(add_calendar(scoped)).drop("date_text")


def whole_weekly_inputs(plan: DataFrame, year: int, *others: Column) -> DataFrame:
    """The rows of :func:`weekly_inputs` for a report that needs every measure."""
    scoped = filter_year(plan, year).select("sku", "date_text", *MEASURES, *others)
    read = read_together(add_calendar(scoped), digit_reading)
    return normalize_digits_only(read, NUMERIC_MEASURES).drop("date_text")


#: Weekly sums, by output name and source column.
WEEKLY_SUMS = {
    "margin_plan": "margin_plan",
    "margin_forecast": "margin_forecast",
    "runrate": "runrate_src",
    "margin_cum_total": "margin_fact",
    "revenue_plan": "revenue_plan",
    "revenue_fact": "revenue_fact",
    "ads_plan": "ads_plan",
    "ads_fact": "ads_fact",
    "ostatok": "stock",
    "ostatok_ff": "stock_ff",
    "ostatok_wb_v_puti": "stock_mp",
    "sales": "sales_units",
    "money_in_goods": "stock_value",
}


@functools.cache
def weekly_aggs() -> tuple[Agg, ...]:
    """The report's aggregates; built once, since each costs JVM round trips."""
    last_day_of_month = F.col("date") == F.last_day(F.col("date"))
    return (
        *[Agg(name, F.sum(src)) for name, src in WEEKLY_SUMS.items()],
        Agg("revenue_forecast", F.sum(F.col("orders_fact") * F.col("buyout_pct"))),
        *mean_parts("ostatok_avg_days", nonzero("stock")),
        *mean_parts("sales_avg_days", nonzero("sales_units")),
        *mean_parts("money_in_goods_avg_days", nonzero("stock_value")),
        *mean_parts("buyout_pct", nonzero("buyout_pct")),
        *weighted_cost_parts("stock", "unit_cost"),
        Agg("prihod_rs_plan", F.sum(F.when(last_day_of_month, F.col("cash_in_plan")))),
        Agg("owning_month", F.min("month"), merge="min"),
    )


def revenue_run_rate(owning: Column, current: Column, elapsed: Column) -> Column:
    """The whole revenue plan of past months, the ``elapsed`` part in the current month, nothing later."""
    return F.when(owning < current, as_double("revenue_plan")).when(owning == current, elapsed).otherwise(F.lit(0.0))


def _weekly_figures(totals: DataFrame, as_of: dt.date, *others: str) -> DataFrame:
    elapsed = RunRateFactor.through_today(as_of).apply(F.col("revenue_plan"))
    runrate_2 = revenue_run_rate(F.col("owning_month"), F.lit(as_of.month), elapsed)
    return weekly_measures(totals, runrate_2.alias("runrate_2"), *others)


def weekly_measures(totals: DataFrame, *others: Column | str) -> DataFrame:
    """The report's measures from its merged aggregates, as doubles."""
    owning, d = F.col("owning_month"), as_double
    return totals.select(
        "week",
        "sku",
        owning.alias("month"),
        *[d(name).alias(name) for name in WEEKLY_SUMS],
        d(F.col("ostatok_ff") + F.col("ostatok_wb_v_puti")).alias("ostatok_ff_plus_mp"),
        finish_forecast_revenue(F.col("revenue_forecast")).alias("revenue_forecast"),
        finish_mean("ostatok_avg_days"),
        finish_mean("sales_avg_days"),
        finish_mean("money_in_goods_avg_days"),
        finish_mean("buyout_pct"),
        finish_weighted_cost().alias("sebes_1"),
        d("prihod_rs_plan").alias("prihod_rs_plan"),
        *others,
    )


def weekly_figures(plan: DataFrame, year: int, as_of: dt.date) -> DataFrame:
    """Weekly measures per (week, sku) in one aggregation, without the month plan."""
    totals = aggregate(weekly_inputs(plan, year), WEEK_KEYS, weekly_aggs())
    return _weekly_figures(totals, as_of)


def month_plan_totals(plan: DataFrame, year: int) -> DataFrame:
    """Digit-read margin and revenue plan per (sku, calendar month of the parsed date)."""
    lines = weekly_inputs(plan, year)
    return lines.groupBy("sku", "month").agg(
        as_double(F.sum("margin_plan")).alias("margin_plan_month"),
        as_double(F.sum("revenue_plan")).alias("revenue_plan_month"),
    )


def weekly_with_month_plan(plan: DataFrame, year: int, as_of: dt.date) -> DataFrame:
    """Weekly measures with the owning month's whole plan, from one scan.

    Lines are aggregated once to (sku, week, month).  A window over that table,
    a handful of rows per article and month, totals each month's plan, and the
    roll-up to weeks keeps the total of the least month.  A week without dates
    and lines without an article have no month plan.
    """
    aggs = weekly_aggs()
    fine = aggregate(weekly_inputs(plan, year), ["sku", "week", "month"], aggs)
    whole_month = Window.partitionBy("sku", "month")
    of_month = {
        f"{c}_month": F.when(F.col("sku").isNotNull(), as_double(F.sum(c).over(whole_month)))
        for c in ("margin_plan", "revenue_plan")
    }
    owned = [F.min_by(name, "month").alias(name) for name in of_month]
    weeks = fine.withColumns(of_month).groupBy(*WEEK_KEYS).agg(*[a.merged() for a in aggs], *owned)
    return _weekly_figures(weeks, as_of, *of_month)


def weekly_summary(plan: DataFrame, *, year: int, as_of: dt.date) -> DataFrame:
    """The 41-column weekly report, sorted by week then sku, NULLs last."""
    joined = weekly_with_month_plan(plan, year, as_of)
    report = kpis.weekly_kpis(joined).withColumns(
        {"year": F.lit(year), "revenue_cum_total": F.col("revenue_forecast")}
    )
    return report.select(*WEEKLY_SUMMARY_COLUMNS).orderBy(
        F.asc_nulls_last("week"), F.asc_nulls_last("sku")
    )


def weekly_kpi_report(plan: DataFrame, year: int, as_of: dt.date, step, columns: list[str]) -> DataFrame:
    """One KPI family of the weekly report that does not need the month plan."""
    return step(weekly_figures(plan, year, as_of)).select("week", "sku", *columns)


def plan_calendar(plan: DataFrame, year: int) -> DataFrame:
    lines = add_calendar(filter_year(plan, year).select("line_id", "date_text"))
    return lines.select("line_id", "date", "week", "month")
