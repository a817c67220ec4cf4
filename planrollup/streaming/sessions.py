"""Working sessions of planners, kept current while the edit log streams in.

A session is an interval of edit times, so a batch of edits changes a planner's
sessions by merging intervals: a late edit may extend one or join two.  Each
batch writes the new sessions of the planners it touches to a partition of its
own; a planner's current sessions are those of their newest batch.  A batch that
is replayed after a failure reads only earlier batches and replaces its own
partition, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planrollup.functions.dates import utc_date
from planrollup.session import checkpoint_root
from planrollup.sources.publish import open_table, overwrite_partitions

#: A longer pause starts a new session.
PAUSE = "INTERVAL 30 MINUTES"
SESSION_LOG = "editor string, session_start timestamp, session_end timestamp, edits bigint, cleared bigint, batch bigint"


def merged_sessions(sessions: DataFrame, *parts: str) -> DataFrame:
    """Sessions joined where one starts within the pause after another's end, per editor and ``parts``."""
    order = Window.partitionBy("editor", *parts).orderBy("session_start", "session_end")
    earlier = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("session_start") > earlier + F.expr(PAUSE), F.lit(True)).cast("int")
    numbered = sessions.withColumn("_new", starts).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy("editor", *parts, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("edits").alias("edits"),
        F.sum("cleared").alias("cleared"),
    ).drop("_session", *parts)


def distinct_edits(edits: DataFrame) -> DataFrame:
    """Every edit once, as a session of its own; a stream remembers the ids it has seen."""
    return edits.dropDuplicates(["edit_id"]).select(
        "editor",
        F.col("edited_at").alias("session_start"),
        F.col("edited_at").alias("session_end"),
        F.lit(1).cast("bigint").alias("edits"),
        F.col("value").isNull().cast("bigint").alias("cleared"),
    )


def current_sessions(log: DataFrame) -> DataFrame:
    newest = log.groupBy(F.col("editor").alias("_editor")).agg(F.max("batch").alias("_batch"))
    rows = log.join(newest, log["editor"].eqNullSafe(newest["_editor"]) & (log["batch"] == newest["_batch"]), "left_semi")
    return rows.drop("batch")


def keep_sessions(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that brings the sessions in ``table`` up to date with a batch of edits."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        # days first, so that a busy planner's edits are not all sorted by one task
        new = merged_sessions(batch.withColumn("_day", utc_date("session_start")), "_day").checkpoint(eager=True)
        log = open_table(spark, table, SESSION_LOG, "batch").where(F.col("batch") < batch_id)
        touched = new.select(F.col("editor").alias("_editor")).distinct()
        known = current_sessions(log)
        known = known.join(touched, known["editor"].eqNullSafe(touched["_editor"]), "left_semi")
        sessions = merged_sessions(new.unionByName(known)).withColumn("batch", F.lit(batch_id).cast("bigint"))
        overwrite_partitions(sessions.checkpoint(eager=True), table)

    return write
