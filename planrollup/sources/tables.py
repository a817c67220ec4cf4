"""Readers for the plan tables, by catalogue name or by Parquet location.

A ``source`` is either a table name known to the session catalogue or a path
(anything containing ``/`` or a URI scheme).  A folder of tables such as an
export holding ``sales_plan.parquet`` can be read with :func:`table_path`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planrollup.schema import (
    CATALOG_SCHEMA,
    PLAN_EDITS_SCHEMA,
    PLAN_LOADS_SCHEMA,
    SALES_PLAN_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _is_path(source: str) -> bool:
    return "/" in source or ":" in source


def read_table(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(source) if _is_path(source) else spark.table(source)


def load_sales_plan(spark: SparkSession, source: str) -> DataFrame:
    """The daily sales plan with the columns the reports read, in table order."""
    return read_table(spark, source).select(*SALES_PLAN_SCHEMA.fieldNames())


def load_catalog(spark: SparkSession, source: str) -> DataFrame:
    """The product catalogue as the reports use it: every row, code and category as stored."""
    return read_table(spark, source).select("sku", "category")


def load_catalog_full(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source).select(*CATALOG_SCHEMA.fieldNames())


def load_plan_loads(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source).select(*PLAN_LOADS_SCHEMA.fieldNames())


def load_plan_edits(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source).select(*PLAN_EDITS_SCHEMA.fieldNames())
