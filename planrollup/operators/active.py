"""How many different articles sold between any two days, from one small summary per day.

An article that sold on several days of a range counts once: on the first of
them, which is the day whose previous sale lies before the range.  So each day
keeps how many of its articles last sold on which earlier day.  That is at most
one number per earlier day, whatever the number of articles, and gives exact
answers for every range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planrollup.functions.dates import plan_date
from planrollup.operators.prepare import filter_year


def daily_activity(plan: DataFrame, year: int) -> DataFrame:
    """``(day, returning)``: for each day with sales, how many of its articles last sold on which day (NULL: never before)."""
    sold = filter_year(plan, year).where(F.col("sku").isNotNull() & F.col("date_text").isNotNull() & (F.col("revenue_fact") > 0))
    days = sold.select("sku", plan_date("date_text").alias("day")).distinct()
    seen = days.withColumn("last_sold", F.lag("day").over(Window.partitionBy("sku").orderBy("day")))
    counts = seen.groupBy("day", "last_sold").agg(F.count(F.lit(1)).alias("articles"))
    return counts.groupBy("day").agg(F.collect_list(F.struct("last_sold", "articles")).alias("returning"))


def active_articles_by_range(spark: SparkSession, summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(first_day, last_day, articles)`` for every range within ``first`` to ``last``, from the daily summaries alone."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    known = days.join(summaries, "day", "left")
    starts = known.select("day", "returning", F.explode(F.sequence(F.lit(first), "day")).alias("first_day"))
    new = F.filter("returning", lambda r: r["last_sold"].isNull() | (r["last_sold"] < F.col("first_day")))
    count = F.coalesce(F.aggregate(new, F.lit(0).cast("long"), lambda total, r: total + r["articles"]), F.lit(0))
    so_far = Window.partitionBy("first_day").orderBy("day")
    return starts.select("first_day", F.col("day").alias("last_day"), F.sum(count).over(so_far).cast("double").alias("articles"))
