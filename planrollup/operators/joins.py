"""The catalogue join of the reports, done after aggregation.

It enriches already-aggregated groups, so neither side carries raw plan lines.
The catalogue is broadcast only after its size has been checked; a catalogue
beyond the bound is joined by shuffle, with AQE free to re-plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs on the narrow projection that is about to be joined, so it
    is a cheap pass over a dimension, and it proves the bound before any
    executor is asked to hold the table in memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def attach_category(groups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join each (sku, month) group to every catalogue row with exactly its sku.

    No match gives one row with a NULL category; a NULL sku matches nothing; two
    catalogue rows for one sku give two rows, even with equal categories.
    """
    dim = broadcast_if_small(catalog.select("sku", "category").where(F.col("sku").isNotNull()))
    return groups.join(dim, on="sku", how="left")
