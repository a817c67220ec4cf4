"""Running and rolling figures per article over plan days.

Windows are partitioned by article but run over *daily* totals, so a window
partition holds at most one row per calendar day of the article, never its
raw lines; an article holding a large share of all lines still fits one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planrollup.functions.dates import plan_date


def _daily(plan: DataFrame, year: int) -> DataFrame:
    scoped = plan.where(
        (F.col("year") == year) & F.col("sku").isNotNull() & F.col("date_text").isNotNull()
    )
    return scoped.withColumn("date", plan_date("date_text"))


def ytd_margin_running(plan: DataFrame, year: int) -> DataFrame:
    """Daily forecast margin per article with its running total since 1 January."""
    lines = _daily(plan, year).where(
        F.col("date").between(dt.date(year, 1, 1), dt.date(year, 12, 31))
    )
    daily = lines.groupBy("sku", "date").agg(
        F.sum(F.coalesce("margin_forecast", F.lit(0))).alias("_margin")
    )
    running = Window.partitionBy("sku").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "sku",
        "date",
        F.col("_margin").cast("double").alias("day_margin"),
        F.sum("_margin").over(running).cast("double").alias("ytd_margin"),
    )


def rolling_7day_revenue(plan: DataFrame, year: int) -> DataFrame:
    """Actual revenue and line count per article over the seven days ending on each plan day."""
    daily = _daily(plan, year).groupBy("sku", "date").agg(
        F.sum(F.coalesce("revenue_fact", F.lit(0))).alias("_revenue"),
        F.count(F.lit(1)).alias("_lines"),
    )
    seven_days = Window.partitionBy("sku").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.select(
        "sku",
        "date",
        F.sum("_revenue").over(seven_days).cast("double").alias("revenue_7d"),
        F.sum("_lines").over(seven_days).alias("lines_7d"),
    )


def month_over_month_revenue(plan: DataFrame, year: int) -> DataFrame:
    """Actual revenue per article and stored month next to the previous month's."""
    scoped = plan.where(
        (F.col("year") == year) & F.col("month").between(1, 12) & F.col("sku").isNotNull()
    )
    monthly = scoped.groupBy("sku", "month").agg(
        F.sum(F.coalesce("revenue_fact", F.lit(0))).alias("_revenue")
    )
    by_month = Window.partitionBy("sku").orderBy("month")
    prev_month, prev_revenue = F.lag("month").over(by_month), F.lag("_revenue").over(by_month)
    previous = F.when(prev_month == F.col("month") - 1, prev_revenue)
    with_prev = monthly.withColumn("_prev", previous)
    return with_prev.select(
        "sku",
        "month",
        F.col("_revenue").cast("double").alias("revenue"),
        F.col("_prev").cast("double").alias("prev_revenue"),
        (F.col("_revenue") - F.col("_prev")).cast("double").alias("change"),
    )
