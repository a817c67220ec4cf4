"""Stock-cover alerts, plan drift, global ranks and the weekly plan's scans, on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from planrollup.operators import coverage, rankings, versions
from planrollup.plans.weekly import weekly_summary
from planrollup.schema import SALES_PLAN_SCHEMA


def _plan(spark, rows: list[dict]):
    names = SALES_PLAN_SCHEMA.fieldNames()
    start = {"line_id": 0, "load_id": 1, "loaded_at": dt.datetime(2025, 1, 1), "year": 2025}
    return spark.createDataFrame([tuple((start | r).get(n) for n in names) for r in rows], SALES_PLAN_SCHEMA)


def test_stock_cover_alerts(spark):
    plan = _plan(
        spark,
        [
            {"sku": "low", "date_text": "15.06.2025", "stock_ff": "10,5", "stock_mp": "9.5", "sales_units": 6},
            {"sku": "low", "date_text": "19.5.2025", "stock_ff": "999", "sales_units": 4},
            {"sku": "low", "date_text": "18.05.2025", "sales_units": 1000},
            {"sku": "low", "date_text": "30.06.2025", "cash_in_plan": "1 000", "sales_units": 1000},
            {"sku": "ample", "date_text": "15.06.2025", "stock_ff": "14", "sales_units": 1},
            {"sku": "unsold", "date_text": "15.06.2025", "stock_ff": "1"},
            {"sku": "no snapshot", "date_text": "14.06.2025", "stock_ff": "1", "sales_units": 5},
            {"sku": "empty", "date_text": "15.06.2025", "sales_units": 2},
        ],
    )
    got = {tuple(r) for r in coverage.stock_cover_alerts(plan, dt.date(2025, 6, 16)).collect()}
    assert got == {("low", 20.0, 10, 2, 4.0, 1000.0), ("empty", 0.0, 2, 1, 0.0, None)}


def test_plan_revision_drift(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    plan = _plan(
        spark,
        [
            {"sku": "a", "date_text": "01.03.2025", "line_id": 1, "loaded_at": early, "margin_plan": Decimal(1)},
            {"sku": "a", "date_text": "1.3.2025", "line_id": 2, "loaded_at": early, "margin_plan": Decimal(10)},
            {"sku": "a", "date_text": "1.3.2025", "line_id": 3, "loaded_at": late, "revenue_plan": Decimal(7)},
            {"sku": "a", "date_text": "2.3.2025", "line_id": 4, "loaded_at": late, "margin_plan": Decimal(5)},
            {"sku": "a", "date_text": "31.02.2025", "line_id": 5, "margin_plan": Decimal(99)},
            {"sku": None, "date_text": "2.3.2025", "line_id": 6, "margin_plan": Decimal(99)},
        ],
    )
    got = [tuple(r) for r in versions.plan_revision_drift(plan).collect()]
    assert got == [("a", dt.date(2025, 3, 1), 2, 1, 15, 5, -10, 0, 7, 7)]


def test_global_ranks_have_no_gaps_without_exchange_reuse(spark):
    rows = spark.range(500_000).select("id", (F.col("id") % 997).alias("value"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = rankings.global_rank_and_running_sum(rows, [F.desc("value"), F.asc("id")], "value")
        n, distinct, least, most = ranked.agg(
            F.count("_rank"), F.countDistinct("_rank"), F.min("_rank"), F.max("_rank")
        ).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (n, distinct, least, most) == (500_000, 500_000, 1, 500_000)
