"""Monthly totals kept current night by night, from changes alone.

A night is the UTC date of an import.  Each night's imports add line keys and
replace versions of known ones, so a total changes by the lines gained minus the
lines lost.  Two tables are kept, both partitioned by night and only added to:
``versions`` has the line that won each key on a night, and ``totals`` the totals
that changed on it, as they stood afterwards.  The current state of either is its
newest row per key.

A run takes all nights after the last finished one, in order, and records them
when everything is written.  A run that stops earlier leaves partitions that the
next one replaces, since it reads only the state of finished nights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planrollup.functions.dates import utc_date
from planrollup.schema import LINE_KEY
from planrollup.session import checkpoint_root
from planrollup.sources.publish import open_table, overwrite_partitions

AMOUNTS = {
    "margin_plan": "decimal(28,2)",
    "revenue_plan": "decimal(28,2)",
    "revenue_fact": "decimal(28,2)",
    "sales_units": "bigint",
}
_SUMS = ", ".join(f"{c}: {t}" for c, t in AMOUNTS.items())
_VERSIONS = (
    "sku string, barcode string, date_text string,"
    f" line struct<loaded_at: timestamp, line_id: bigint, year: int, month: int, {_SUMS}>, night date"
)
_TOTALS = f"sku string, month int, added bigint, removed bigint, lines bigint, {_SUMS.replace(':', '')}, night date"


def nightly_versions(lines: DataFrame) -> DataFrame:
    """``(key, line, night)``: the line that wins each key among those imported on a night."""
    line = F.struct("loaded_at", "line_id", "year", "month", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in AMOUNTS.items()])
    keyed = lines.where(F.col("sku").isNotNull() & F.col("date_text").isNotNull())
    return keyed.groupBy(*LINE_KEY, utc_date("loaded_at").alias("night")).agg(F.max(line).alias("line")).select(*LINE_KEY, "line", "night")


def night_changes(versions: DataFrame, before: DataFrame, year: int) -> DataFrame:
    """``(night, sku, month, added, removed, lines, amounts)``: what each night's versions change in the totals.

    ``before`` holds the versions that stood when the first of the nights began.
    """
    order = Window.partitionBy(*LINE_KEY).orderBy("night")
    every = versions.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
    gained, lost = F.struct(F.lit(1).alias("sign"), "line.*"), F.struct(F.lit(-1).alias("sign"), "old.*")
    moved = every.withColumn("old", F.lag("line").over(order)).where("new").select("night", "sku", F.explode(F.array(gained, lost)).alias("line"))
    counted = moved.where((F.col("line.year") == year) & F.col("line.month").between(1, 12)).select("night", "sku", "line.*")
    return counted.groupBy("night", "sku", "month").agg(
        F.count_if(F.col("sign") > 0).alias("added"),
        F.count_if(F.col("sign") < 0).alias("removed"),
        F.sum("sign").alias("lines"),
        *[F.sum(F.col("sign") * F.col(c)).cast(t).alias(c) for c, t in AMOUNTS.items()],
    )


def running_totals(changes: DataFrame, before: DataFrame) -> DataFrame:
    """The totals after each night: those of ``before``, moved by the changes of every night so far."""
    names = ["lines", *AMOUNTS]
    so_far = Window.partitionBy("sku", "month").orderBy("night").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = changes.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
    types = {"lines": "bigint"} | AMOUNTS
    totals = every.select("night", "sku", "month", "added", "removed", "new", *[F.sum(c).over(so_far).cast(types[c]).alias(c) for c in names])
    return totals.where("new").drop("new")


def nightly_totals_refresh(
    spark: SparkSession, plan: DataFrame, tables: str, year: int, last_night: dt.date | None = None
) -> DataFrame:
    """Take in every night not yet done, up to ``last_night``; returns all nights' totals.

    ``tables`` is the common beginning of the names of the stored tables.
    """
    versions_table, totals_table, progress_table = (f"{tables}_{part}" for part in ("versions", "totals", "progress"))
    progress = open_table(spark, progress_table, "night date")
    versions = open_table(spark, versions_table, _VERSIONS, "night")
    totals = open_table(spark, totals_table, _TOTALS, "night")
    done = progress.agg(F.max("night")).first()[0] or dt.date(1970, 1, 1)
    checkpoint_root(spark)

    lines = plan.where(F.col("loaded_at") >= F.timestamp_seconds(F.lit(86400 * ((done - dt.date(1970, 1, 1)).days + 1))))
    if last_night:
        lines = lines.where(utc_date("loaded_at") <= F.lit(last_night))
    new = nightly_versions(lines).checkpoint(eager=True)
    nights = new.select("night").distinct().checkpoint(eager=True)
    if not nights.isEmpty():
        finished = versions.where(F.col("night") <= F.lit(done))
        keys = new.select(*[F.col(c).alias(f"_n_{c}") for c in LINE_KEY]).distinct()
        touched = finished.join(keys, [finished[c].eqNullSafe(keys[f"_n_{c}"]) for c in LINE_KEY], "left_semi")
        standing = touched.groupBy(*LINE_KEY).agg(F.max(F.struct("night", "line")).alias("last")).select(*LINE_KEY, "last.line", "last.night")
        changes = night_changes(new, standing, year)
        latest = totals.where(F.col("night") <= F.lit(done)).groupBy("sku", "month").agg(F.max_by(F.struct(*totals.columns), "night").alias("last"))
        after = running_totals(changes, latest.select("last.*")).checkpoint(eager=True)
        overwrite_partitions(new.select(*versions.columns).hint("rebalance", "night"), versions_table)
        overwrite_partitions(after.select(*totals.columns).hint("rebalance", "night"), totals_table)
        nights.write.mode("append").insertInto(progress_table)
        for table in (versions_table, totals_table, progress_table):
            spark.catalog.refreshTable(table)
    finished = spark.table(progress_table).agg(F.max("night")).first()[0]
    shown = spark.table(totals_table).where(F.col("night") <= F.lit(finished))
    return shown.select("night", "sku", "month", "added", "removed", "lines", *AMOUNTS)
