"""Sketch answers stay within their stated error of exact answers on the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from planrollup.operators import sketches
from planrollup.sources.tables import load_sales_plan, table_path


@pytest.fixture(scope="module")
def plan(spark, data_root):
    return load_sales_plan(spark, table_path(f"{data_root}/sf0.01", "sales_plan"))


def test_distinct_counts_within_three_standard_deviations(plan):
    exact = {
        r.month: r.n
        for r in plan.where((F.col("year") == 2025) & F.col("month").between(1, 12) & F.col("sku").isNotNull())
        .groupBy("month")
        .agg(F.countDistinct("sku").alias("n"))
        .collect()
    }
    approx = {r.month: r.distinct_skus for r in sketches.approx_distinct_skus(plan, 2025).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 3 * sketches.DISTINCT_RSD * n + 1


def test_quantiles_within_their_rank_error(plan):
    scoped = plan.where(
        (F.col("year") == 2025) & F.col("month").between(1, 12) & F.col("revenue_fact").isNotNull()
    ).select("month", F.col("revenue_fact").cast("double").alias("v"))
    values = {}
    for r in scoped.collect():
        values.setdefault(r.month, []).append(r.v)
    for r in sketches.approx_revenue_quantiles(plan, 2025).collect():
        ordered = sorted(values[r.month])
        n = len(ordered)
        slack = n / sketches.QUANTILE_ACCURACY + 1
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for v in ordered if v < got)
            at_most = sum(1 for v in ordered if v <= got)
            assert below - slack <= q * n <= at_most + slack
