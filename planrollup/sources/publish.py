"""Publishing a report as a full refresh.

A report is rebuilt from scratch on every run, so reruns never accumulate rows.
Publishing a group of reports is all-or-nothing: every report is first
materialised under the shared checkpoint folder, and only once all of them have
been computed are the target tables replaced.  Unreadable input therefore fails
the run before any target is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planrollup.session import checkpoint_root


def table_folder(spark: SparkSession, table: str) -> str:
    """Where the files of ``db.name`` lie; a new session finds them there without a shared catalogue."""
    database, _, name = table.rpartition(".")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{database}.db/{name}" if database else f"{root}/{name}"


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database of ``db.name`` if it is missing."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.', 1)[0]}`")


def publish_report(df: DataFrame, target: str) -> None:
    """Replace the table ``target`` (``db.name``) with ``df``, creating its database."""
    spark = df.sparkSession
    ensure_database(spark, target)
    folder = table_folder(spark, target)
    df.write.mode("overwrite").format("parquet").option("path", folder).saveAsTable(target)


def open_table(spark: SparkSession, table: str, columns: str, partition_by: str | None = None) -> DataFrame:
    """The table ``db.name``, created empty or with the files that an earlier session left in its folder."""
    ensure_database(spark, table)
    if not spark.catalog.tableExists(table):
        folder = table_folder(spark, table)
        parts = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        if partition_by:  # makes the folder, and adds nothing to it
            spark.createDataFrame([], columns).write.mode("append").partitionBy(partition_by).parquet(folder)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION '{folder}'")
        if partition_by:
            spark.catalog.recoverPartitions(table)
    return spark.table(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Insert ``df`` into ``table``, replacing only the partitions ``df`` has rows for."""
    conf = df.sparkSession.conf
    setting = "spark.sql.sources.partitionOverwriteMode"
    previous = conf.get(setting)
    conf.set(setting, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        conf.set(setting, previous)


def publish_reports(spark: SparkSession, reports: dict[str, DataFrame]) -> dict[str, int]:
    """Publish several reports together; returns the row count of each target.

    Each report is checkpointed (reliably, to the shared folder) before any
    target is replaced, which both proves the inputs readable and cuts lineage
    so that the write does not recompute the aggregation.
    """
    checkpoint_root(spark)
    materialised = {target: df.checkpoint(eager=True) for target, df in reports.items()}
    counts = {}
    for target, df in materialised.items():
        publish_report(df, target)
        counts[target] = spark.table(target).count()
    return counts
