"""Ingesting imported plan files into typed, deduplicated tables.

``ingest_sales_plan`` reads plan files with the declared schema, drops exact
repeats, sends lines the reports cannot read to a quarantine table with the
rule they break, and writes the clean lines with their parsed day and week.

``incremental_plan_ingest`` appends each import's lines to a plan table once,
in import order.  Every import owns one ``load_id`` partition of the target,
written with dynamic partition overwrite, and is recorded in a progress table
only after its partition is written.  A run that stops anywhere is resumed by
running it again: imports that are unrecorded, or hold another number of lines
than recorded, are rewritten whole, the others are skipped, so nothing is lost
and nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planrollup.functions.dates import iso_week, plan_date_or_null
from planrollup.operators.quality import first_broken_rule
from planrollup.schema import SALES_PLAN_SCHEMA
from planrollup.session import checkpoint_root
from planrollup.sources.publish import open_table, overwrite_partitions, publish_report


class SchemaMismatch(ValueError):
    """A plan file does not carry the declared column types."""


def read_declared(spark: SparkSession, path: str) -> DataFrame:
    """Read plan files with the declared schema, failing on any column of another type."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wrong = [
        f"{f.name}: declared {f.dataType.simpleString()}, found "
        f"{found[f.name].simpleString() if f.name in found else 'nothing'}"
        for f in SALES_PLAN_SCHEMA.fields
        if found.get(f.name) != f.dataType
    ]
    if wrong:
        raise SchemaMismatch("plan files do not match the declared schema: " + "; ".join(wrong))
    return spark.read.schema(SALES_PLAN_SCHEMA).parquet(path)


def split_clean_and_quarantine(plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct lines split into readable ones (with date and week) and failing ones (with reason)."""
    lines = plan.dropDuplicates(["line_id"]).withColumn("reason", first_broken_rule())
    columns = SALES_PLAN_SCHEMA.fieldNames()
    clean = lines.where(F.col("reason").isNull()).withColumn("date", plan_date_or_null("date_text"))
    clean = clean.withColumn("week", iso_week("date"))
    ordered = columns[:6] + ["date", "week"] + columns[6:]
    quarantine = lines.where(F.col("reason").isNotNull()).select(*columns, "reason")
    return clean.select(*ordered), quarantine


def ingest_sales_plan(
    spark: SparkSession, path: str, clean_table: str, quarantine_table: str
) -> DataFrame:
    """Write the clean plan table and its quarantine; returns the clean table.

    Both tables are replaced on every run, so rerunning over the same files
    gives the same tables.
    """
    clean, quarantine = split_clean_and_quarantine(read_declared(spark, path))
    for table, df in ((clean_table, clean), (quarantine_table, quarantine)):
        publish_report(df, table)
    return spark.table(clean_table)


def pending_imports(loads: DataFrame, target: DataFrame, progress: DataFrame) -> DataFrame:
    """Import ids that are not recorded as done, or whose lines in the target are not as many as recorded."""
    held = target.groupBy("load_id").agg(F.count(F.lit(1)).alias("_held"))
    recorded = progress.groupBy("load_id").agg(F.max_by("lines", "committed_at").alias("_lines"))
    done = recorded.join(held, "load_id", "left").where(F.col("_lines") == F.coalesce("_held", F.lit(0)))
    return loads.select("load_id").distinct().join(done, "load_id", "left_anti")


def incremental_plan_ingest(
    spark: SparkSession,
    plan: DataFrame,
    loads: DataFrame,
    target_table: str,
    progress_table: str,
    most_imports: int | None = None,
) -> DataFrame:
    """Append every import not yet done to ``target_table``, in one pass over the plan.

    ``most_imports`` ends the run after the earliest so many, as an operator
    would split a long backfill; running again takes the next ones.
    """
    target = open_table(spark, target_table, "line_id bigint, loaded_at timestamp, load_id bigint", "load_id")
    progress = open_table(spark, progress_table, "load_id bigint, lines bigint, committed_at timestamp")
    checkpoint_root(spark)
    todo = pending_imports(loads, target, progress)
    todo = todo.orderBy("load_id").limit(most_imports) if most_imports else todo
    todo = todo.checkpoint(eager=True)
    lines = plan.join(todo, "load_id", "left_semi").dropDuplicates(["load_id", "line_id"])
    overwrite_partitions(lines.select("line_id", "loaded_at", "load_id").hint("rebalance", "load_id"), target_table)
    spark.catalog.refreshTable(target_table)
    written = spark.table(target_table).groupBy("load_id").count()
    done = todo.join(written, "load_id", "left").select(
        "load_id", F.coalesce("count", F.lit(0)).cast("bigint").alias("lines"), F.current_timestamp().alias("committed_at")
    )
    done.write.mode("append").insertInto(progress_table)
    return spark.table(target_table).select("line_id", "load_id", "loaded_at")
