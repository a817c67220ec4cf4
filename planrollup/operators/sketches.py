"""Approximate summaries of the plan, computed with mergeable sketches.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary
behind ``percentile_approx``; both are built per partition and merged, so a
month holding most lines costs no more than a pass over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summary: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
#: Smallest share of the year's lines that makes an article a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def _month_scope(plan: DataFrame, year: int) -> DataFrame:
    return plan.where((F.col("year") == year) & F.col("month").between(1, 12))


def approx_distinct_skus(plan: DataFrame, year: int) -> DataFrame:
    """Estimated number of distinct article codes per stored month."""
    scoped = _month_scope(plan, year).where(F.col("sku").isNotNull())
    return scoped.groupBy("month").agg(
        F.approx_count_distinct("sku", rsd=DISTINCT_RSD).cast("double").alias("distinct_skus")
    )


def approx_revenue_quantiles(plan: DataFrame, year: int) -> DataFrame:
    """Estimated median and 90th percentile of line-level actual revenue per stored month."""
    scoped = _month_scope(plan, year).where(F.col("revenue_fact").isNotNull())
    q = F.percentile_approx(
        F.col("revenue_fact").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY
    )
    return scoped.groupBy("month").agg(q.alias("_q")).select(
        "month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def heavy_hitter_skus(plan: DataFrame, year: int, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Articles holding more than ``min_share`` of the year's plan lines, with their share.

    Counting per article is a partial aggregation whose output has one row per
    article, so the shares are exact rather than estimated; the year's line
    count is one distributed count.
    """
    scoped = plan.where(F.col("year") == year)
    total = scoped.count()
    per_sku = scoped.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    shares = per_sku.select("sku", (F.col("_rows") / F.lit(max(total, 1))).alias("share"))
    return shares.where(F.col("share") > min_share)
