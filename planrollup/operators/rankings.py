"""Rankings of articles by forecast margin: ABC classes and top articles per category.

Neither ranking moves a whole group to one task.  The ABC ranking needs a
global order and a running total: the articles are range-partitioned by the
sort order, each partition computes local ranks and running sums, and a table
with one row per partition supplies the offsets.  The top-N per category first
keeps the top N within salted sub-groups, so a category holding most articles
is ranked in parallel and only ``N x buckets`` candidates meet in the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planrollup.operators.joins import broadcast_if_small
from planrollup.session import checkpoint_root

#: Salt buckets for the first round of a per-group top-N.
TOP_N_BUCKETS = 32


def sku_margins(plan: DataFrame, year: int) -> DataFrame:
    """Forecast margin of the monthly-report lines per article (NULL margins count as 0)."""
    scoped = plan.where(
        (F.col("year") == year) & F.col("month").between(1, 12) & F.col("sku").isNotNull()
    )
    return scoped.groupBy("sku").agg(
        F.sum(F.coalesce("margin_forecast", F.lit(0))).alias("margin")
    )


def global_rank_and_running_sum(
    df: DataFrame, order: list[Column], value: str, partitions: int | None = None
) -> DataFrame:
    """Add ``_rank`` (1, 2, ... in ``order``), ``_running`` (Σ ``value`` up to the row)
    and ``_grand_total`` (Σ ``value`` over all rows).

    ``order`` must be a total order.  The data is range-partitioned on it, each
    partition is ranked by a window over that partition only, and per-partition
    counts and totals, one row per partition, give each partition its offset.
    The partitioned rows are stored first: Spark draws the ranges from a sample,
    so computing them twice could deal rows and offsets differently.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sorted_df.withColumns(
        {"_local_rank": F.row_number().over(local), "_local_sum": F.sum(value).over(upto)}
    )
    sizes = sorted_df.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_total")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_sum_offset"),
        F.sum("_total").over(everything).alias("_grand_total"),
    )
    joined = ranked.join(F.broadcast(offsets), on="_part")
    return joined.withColumns(
        {
            "_rank": (F.col("_local_rank") + F.col("_rank_offset")).cast("int"),
            "_running": F.col("_local_sum") + F.col("_sum_offset"),
        }
    ).drop("_part", "_local_rank", "_local_sum", "_rank_offset", "_sum_offset")


def abc_margin_classes(plan: DataFrame, year: int) -> DataFrame:
    """A, B or C per article by its cumulative share of the year's positive forecast margin.

    Articles are ranked by margin descending, ties by code; A holds the first
    80 % of the positive margin, B the next 15 %, C the rest and every article
    without a positive margin.
    """
    margins = sku_margins(plan, year).withColumn(
        "_positive", F.greatest(F.col("margin"), F.lit(0).cast("decimal(28,2)"))
    )
    ranked = global_rank_and_running_sum(margins, [F.desc("margin"), F.asc("sku")], "_positive")
    total = F.col("_grand_total").cast("double")
    share = F.when(total > 0, F.col("_running").cast("double") / total).otherwise(F.lit(0.0))
    out = ranked.withColumn("cum_share", share)
    positive = F.col("margin") > 0
    klass = (
        F.when(positive & (F.col("cum_share") <= 0.8), F.lit("A"))
        .when(positive & (F.col("cum_share") <= 0.95), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return out.select(
        "sku",
        F.col("margin").cast("double").alias("margin"),
        F.col("_rank").alias("rank"),
        "cum_share",
        klass.alias("abc_class"),
    )


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, buckets: int = TOP_N_BUCKETS
) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (a total order), with ``rank``.

    Round one ranks inside (group, salt) sub-groups and keeps the first ``n`` of
    each; the global top ``n`` of a group is contained in those candidates, so
    round two ranks at most ``n x buckets`` rows per group.
    """
    salted = df.withColumn("_salt", F.abs(F.xxhash64(*df.columns)) % buckets)
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= n)
    return ranked.drop("_salt", "_r")


def top_skus_by_margin(plan: DataFrame, catalog: DataFrame, year: int, n: int = 10) -> DataFrame:
    """The ``n`` articles with the highest forecast margin in each catalogue category."""
    categories = broadcast_if_small(
        catalog.where(F.col("sku").isNotNull() & F.col("category").isNotNull())
        .select("sku", "category")
        .distinct()
    )
    scored = sku_margins(plan, year).join(categories, on="sku")
    top = top_n_per_group(scored, ["category"], [F.desc("margin"), F.asc("sku")], n)
    return top.select(
        "category", F.col("rank").cast("int").alias("rank"), "sku", F.col("margin").cast("double").alias("margin")
    )
