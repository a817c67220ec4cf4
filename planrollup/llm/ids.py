"""Carrying row ids through pandas, which turns whole numbers into floats where one of them is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def carried(key: str) -> Column:
    """The id as text, in a column ``doc``."""
    return F.col(key).cast("string").alias("doc")


def restored(rows: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """Rows with ``doc`` turned back into the documents' id column."""
    return rows.withColumn("doc", F.col("doc").cast(documents.schema[key].dataType)).withColumnRenamed("doc", key)
