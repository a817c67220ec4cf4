"""Structured Streaming jobs that keep plan totals and edit views current.

Each job reads arriving Parquet files (plan imports or edit-log extracts) from a
landing folder, keeps its aggregate in the state store, and upserts the rows
that changed in each micro-batch into a result table.  Progress and state live
in a checkpoint location, so a stopped job resumes where it left off.

The sink is idempotent: a micro-batch in update mode carries the *current*
value of every changed key, and the upsert replaces those keys, so replaying a
batch after a failure rewrites the same rows instead of adding them twice.
Late lines simply update their key; no watermark drops them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from planrollup.functions.dates import plan_date, utc_hour
from planrollup.functions.ratios import as_double
from planrollup.schema import PLAN_EDITS_SCHEMA, SALES_PLAN_SCHEMA
from planrollup.session import checkpoint_root
from planrollup.sources.publish import open_table, overwrite_partitions, publish_report, table_folder


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def upsert_into(
    table: str, keys: list[str], partition_by: str | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that replaces the rows of ``table`` whose ``keys`` changed.

    Keys compare NULL-safely.  The changed rows are checkpointed to the shared
    folder first, so the stateful plan runs once per batch.  With
    ``partition_by`` (a key column) the table is partitioned by it and a batch
    rewrites only the partitions it touches, by dynamic partition overwrite;
    without it the table, meant to stay small, is rewritten whole.  The merged
    rows are checkpointed before they replace the old ones, since they are
    computed from them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        changed = batch.checkpoint(eager=True)
        current = open_result(changed, table, partition_by)
        if partition_by:
            # one value per touched partition: a handful of months or days per batch
            touched = [r[0] for r in changed.select(partition_by).distinct().collect()]
            current = current.where(F.col(partition_by).isin(touched))
        probe = changed.select(*[F.col(k).alias(f"_c_{k}") for k in keys])
        on = [current[k].eqNullSafe(probe[f"_c_{k}"]) for k in keys]
        kept = current.join(probe, on, "left_anti")
        merged = kept.unionByName(changed).checkpoint(eager=True)
        if partition_by:
            overwrite_partitions(merged.select(*spark.table(table).columns), table)
        else:
            publish_report(merged, table)
        spark.catalog.refreshTable(table)

    return write


def open_result(rows: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
    """The result table for such rows: new, or with what an earlier process left in its folder."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields)
    return open_table(rows.sparkSession, table, columns, partition_by)


def progress_folder(spark: SparkSession, table: str) -> str:
    """Where a stream into ``table`` keeps its progress and state: beside the table, so both last equally long."""
    return f"{table_folder(spark, table)}_progress"


def run_to_completion(
    updates: DataFrame,
    table: str,
    keys: list[str],
    checkpoint: str,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Process everything available now, upserting each batch, then stop."""
    open_result(updates, table, partition_by)
    return process_available(updates, upsert_into(table, keys, partition_by), table, checkpoint)


def process_available(
    updates: DataFrame, sink: Callable[[DataFrame, int], None], table: str, checkpoint: str
) -> StreamingQuery:
    """Hand everything available now to ``sink``, which writes ``table``, batch by batch, then stop."""
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # the sink wrote through the query's own session; drop this session's stale file listing
    updates.sparkSession.catalog.refreshTable(table)
    return query


def monthly_totals_updates(lines: DataFrame, year: int) -> DataFrame:
    """Per (sku, stored month): margin and revenue plan sums and the line count."""
    scoped = lines.where((F.col("year") == year) & F.col("month").between(1, 12))
    totals = scoped.groupBy("sku", "month").agg(
        F.sum("margin_plan").alias("_mp"),
        F.sum("revenue_plan").alias("_rp"),
        F.count(F.lit(1)).alias("lines"),
    )
    return totals.select(
        "sku",
        "month",
        as_double("_mp").alias("margin_plan"),
        as_double("_rp").alias("revenue_plan"),
        "lines",
    )


def daily_plan_totals_updates(lines: DataFrame, year: int) -> DataFrame:
    """Per plan day: planned and actual revenue sums and the line count."""
    scoped = lines.where((F.col("year") == year) & F.col("date_text").isNotNull())
    totals = scoped.groupBy(plan_date("date_text").alias("date")).agg(
        F.sum("revenue_plan").alias("_rp"),
        F.sum("revenue_fact").alias("_rf"),
        F.count(F.lit(1)).alias("lines"),
    )
    return totals.select(
        "date", as_double("_rp").alias("revenue_plan"), as_double("_rf").alias("revenue_fact"), "lines"
    )


def latest_cell_values_updates(edits: DataFrame) -> DataFrame:
    """Per plan cell: the newest edit by (edited_at, edit_id), whatever order edits arrive in."""
    usable = edits.where(F.col("sku").isNotNull() & F.col("date_text").isNotNull())
    cells = usable.withColumn("field", F.lower(F.trim("field")))
    newest = cells.groupBy("sku", "barcode", "date_text", "field").agg(
        F.max(F.struct("edited_at", "edit_id", "value")).alias("_win")
    )
    return newest.select(
        "sku",
        "barcode",
        "date_text",
        "field",
        F.col("_win.value").alias("value"),
        F.col("_win.edit_id").alias("edit_id"),
        F.col("_win.edited_at").alias("edited_at"),
    )


def edit_counts_hourly_updates(edits: DataFrame) -> DataFrame:
    """Distinct edits per planner and UTC hour of edit time; replays count once."""
    distinct = edits.dropDuplicates(["edit_id"])
    return distinct.groupBy("editor", utc_hour("edited_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("edits")
    )


#: Per stream: input schema, result keys, and the key column partitioning a result
#: that grows with the articles (None for results of one row per day or hour).
STREAMS = {
    "monthly_totals": (SALES_PLAN_SCHEMA, ["sku", "month"], "month"),
    "daily_plan_totals": (SALES_PLAN_SCHEMA, ["date"], None),
    "latest_cell_values": (PLAN_EDITS_SCHEMA, ["sku", "barcode", "date_text", "field"], "date_text"),
    "edit_counts_hourly": (PLAN_EDITS_SCHEMA, ["editor", "window_start"], None),
}
