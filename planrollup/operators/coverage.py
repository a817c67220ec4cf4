"""Calendar views of the plan: coverage gaps, stock-outs, month ends and week quirks.

Each job first aggregates lines to one row per article and day (or per day),
so any later grouping works on at most one row per calendar day, however many
barcodes or repeated lines an article has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planrollup.functions.dates import iso_week, plan_date
from planrollup.functions.numbers import comma_reading, digit_reading
from planrollup.functions.ratios import as_double
from planrollup.operators.prepare import filter_year
from planrollup.operators.versions import current_plan_lines


def _dated(plan: DataFrame, year: int, need_sku: bool = True) -> DataFrame:
    scoped = plan.where((F.col("year") == year) & F.col("date_text").isNotNull())
    if need_sku:
        scoped = scoped.where(F.col("sku").isNotNull())
    return scoped.withColumn("date", plan_date("date_text"))


def plan_coverage_gaps(plan: DataFrame, year: int) -> DataFrame:
    """Per article and calendar month of its planned span: days covered and days missing.

    The span runs from the article's first to its last plan day; months inside
    the span without any line still get a row.
    """
    days = _dated(plan, year).select("sku", "date").distinct()
    spans = days.groupBy("sku").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    months = spans.select(
        "sku",
        "_first",
        "_last",
        F.explode(
            F.sequence(
                F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("month_start"),
    )
    span_days = (
        F.datediff(
            F.least(F.col("_last"), F.last_day("month_start")),
            F.greatest(F.col("_first"), F.col("month_start")),
        )
        + 1
    )
    covered = days.groupBy("sku", F.trunc("date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("_covered")
    )
    joined = months.join(covered, on=["sku", "month_start"], how="left")
    with_lines = F.coalesce("_covered", F.lit(0)).cast("int")
    return joined.select(
        "sku",
        "month_start",
        span_days.cast("int").alias("span_days"),
        with_lines.alias("days_with_lines"),
        (span_days - with_lines).cast("int").alias("missing_days"),
    )


def stock_out_days(plan: DataFrame, year: int) -> DataFrame:
    """Per article and calendar month: plan days, and days whose total stock is zero."""
    daily = (
        _dated(plan, year)
        .groupBy("sku", "date")
        .agg(F.sum(comma_reading("stock")).alias("_stock"))
    )
    return daily.groupBy("sku", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("_stock") == 0, F.lit(1))).alias("out_days"),
    )


def stock_cover_alerts(plan: DataFrame, as_of: dt.date, sales_span: int = 28, fewer_than: float = 14.0) -> DataFrame:
    """Articles whose stock lasts fewer than ``fewer_than`` days at their recent pace of sales.

    Stock is that of the day before ``as_of``; the pace is the units sold per
    plan day over the ``sales_span`` days up to then.  Receipts are those planned
    for the last day of the month of ``as_of``, NULL without lines on that day.
    Articles without stock lines on the snapshot day or without sales are left out.
    """
    snapshot = as_of - dt.timedelta(days=1)
    recent = F.col("date").between(as_of - dt.timedelta(days=sales_span), snapshot)
    month_end = F.col("date") == F.last_day(F.lit(as_of))
    stock = F.when(F.col("date") == snapshot, comma_reading("stock_ff") + comma_reading("stock_mp"))
    daily = (
        _dated(plan, as_of.year)
        .where(recent | month_end)
        .groupBy("sku", "date")
        .agg(
            F.sum(stock).alias("stock"),
            F.sum(F.coalesce("sales_units", F.lit(0))).alias("units"),
            F.sum(F.when(month_end, comma_reading("cash_in_plan"))).alias("receipts"),
        )
    )
    articles = daily.groupBy("sku").agg(
        F.sum("stock").cast("double").alias("stock"),
        F.sum(F.when(recent, F.col("units"))).alias("units"),
        F.count(F.when(recent, F.lit(1))).alias("sales_days"),
        F.sum("receipts").cast("double").alias("planned_receipts"),
    )
    covered = articles.where("stock is not null and units > 0").withColumn(
        "days_of_cover", F.col("stock") * F.col("sales_days") / F.col("units")
    )
    return covered.where(F.col("days_of_cover") < fewer_than).select(
        "sku", "stock", "units", "sales_days", "days_of_cover", "planned_receipts"
    )


def cash_receipts_calendar(plan: DataFrame, year: int) -> DataFrame:
    """Planned bank receipts on each month-end day, over all articles."""
    dated = plan.where(F.col("year") == year).withColumn("date", plan_date("date_text"))
    month_ends = dated.where(F.col("date") == F.last_day("date"))
    return month_ends.groupBy(F.col("date").alias("month_end")).agg(
        F.sum(digit_reading("cash_in_plan")).cast("double").alias("receipts"),
        F.count(F.lit(1)).alias("lines"),
    )


def daily_inventory_value(plan: DataFrame, year: int) -> DataFrame:
    """Planned money in goods and units in stock per plan day, over all articles."""
    return (
        _dated(plan, year, need_sku=False)
        .groupBy("date")
        .agg(
            F.sum(comma_reading("stock_value")).cast("double").alias("stock_value"),
            F.sum(comma_reading("stock")).cast("double").alias("stock_units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def year_end_week_collision(plan: DataFrame, year: int) -> DataFrame:
    """Articles whose ISO week 1 mixes late-December and early-January days.

    Weeks carry no year, so 29-31 December fall into the same week-1 group as
    the first days of January.
    """
    scoped = plan.where((F.col("year") == year) & F.col("sku").isNotNull())
    week1 = scoped.withColumn("date", plan_date("date_text")).where(iso_week("date") == 1)
    december = F.month("date") == 12
    grouped = week1.groupBy("sku").agg(
        F.count(F.when(december, F.lit(1))).alias("december_lines"),
        F.count(F.when(F.month("date") == 1, F.lit(1))).alias("january_lines"),
        F.array_sort(F.collect_set(F.when(december, F.year("date")))).alias("december_years"),
    )
    return grouped.where((F.col("december_lines") > 0) & (F.col("january_lines") > 0))


def week_month_splits(plan: DataFrame, year: int) -> DataFrame:
    """Week-article groups whose days fall in two calendar months, with the lines in each."""
    dated = _dated(plan, year).withColumns({"week": iso_week("date"), "month": F.month("date")})
    per_month = dated.groupBy("week", "sku", "month").agg(F.count(F.lit(1)).alias("_lines"))
    grouped = per_month.groupBy("week", "sku").agg(
        F.min("month").alias("owning_month"),
        F.max("month").alias("other_month"),
        F.min_by("_lines", "month").alias("owning_lines"),
        F.max_by("_lines", "month").alias("other_lines"),
    )
    return grouped.where(F.col("owning_month") != F.col("other_month"))


def stock_runout_dates(plan: DataFrame, year: int, as_of: dt.date) -> DataFrame:
    """The day on which each article's stock runs out if it sells as forecast, and the units then missing.

    The stock is that of the day before ``as_of``, from current plan lines.  It
    runs out on the first day by whose end the units forecast since ``as_of``
    exceed it; returns go back to stock, and deliveries are not known.  Articles
    without lines on the stock day are left out.
    """
    lines = filter_year(current_plan_lines(plan), year).select("sku", plan_date("date_text").alias("date"), "stock_ff", "stock_mp", "sales_units")
    stock_day = F.col("date") == F.lit(as_of - dt.timedelta(days=1))
    units = F.when(F.col("date") >= F.lit(as_of), F.coalesce("sales_units", F.lit(0)))
    days = lines.groupBy("sku", "date").agg(
        F.sum(F.when(stock_day, comma_reading("stock_ff") + comma_reading("stock_mp"))).alias("stock"), F.sum(units).alias("units")
    )
    article = Window.partitionBy("sku")
    sold = F.sum("units").over(article.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = days.select("sku", "date", "units", F.max("stock").over(article).alias("stock"), sold.alias("sold")).where("stock is not null")
    found = running.groupBy("sku", "stock").agg(
        F.min(F.when(F.col("units").isNotNull() & (F.col("sold") > F.col("stock")), F.col("date"))).alias("run_out_date"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("demand"),
    )
    return found.select(
        "sku",
        as_double("stock").alias("stock"),
        "run_out_date",
        F.date_diff("run_out_date", F.lit(as_of)).alias("days_left"),
        as_double(F.greatest(F.col("demand") - F.col("stock"), F.lit(0))).alias("missing_units"),
    )
