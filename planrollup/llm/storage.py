"""Cutting lineage in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from planrollup.session import checkpoint_root, scratch_path

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def kept(df: DataFrame) -> DataFrame:
    """The rows, computed once and stored in the shared checkpoint folder, where a lost executor cannot take them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """The rows, written to a new folder under the shared checkpoint folder and read back; and that folder."""
    spark = df.sparkSession
    folder = scratch_path(spark, purpose)
    df.write.parquet(folder)
    return spark.read.parquet(folder), folder


def measured(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read back.

    Spark then knows their size before it plans a join, and broadcasts them
    only when they are under its own limit.
    """
    rows, folder = stored(df, purpose)
    made = _temporary.get()
    if made is not None:
        made.append(folder)
    return rows


def remove(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that stored() made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end what measured() stores inside the block; nothing may read it lazily afterwards."""
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            remove(spark, folder)
