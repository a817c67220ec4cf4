"""Both reports on the seven-line golden plan, every column checked."""

from __future__ import annotations

import datetime as dt

import pytest

from planrollup.plans.monthly import monthly_summary
from planrollup.plans.weekly import weekly_summary
from planrollup.schema import MONTHLY_SUMMARY_COLUMNS, WEEKLY_SUMMARY_COLUMNS
from tests.plan_rows import GOLDEN, GOLDEN_AS_OF, catalog_frame, plan_frame

N = None

# Expected monthly rows: (A, Jan), (A, Feb), (A, Dec), (B, Feb); columns after end_of_month/category.
MONTHLY_EXPECTED = {
    "sku": ["A", "A", "A", "B"],
    "month": [1, 2, 12, 2],
    "end_of_month": [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 12, 31), dt.date(2025, 2, 28)],
    "category": ["Shoes", "Shoes", "Shoes", N],
    "margin_plan": [300, 280, 280, N],
    "margin_forecast": [40, 210, 0, N],
    "runrate": [107.142857, 100, 100, N],
    "percent_plan": [0.357143, 0.357143, 0.357143, 0],
    "percent_fact": [0.133333, 0.75, 0, 0],
    "tempo": [2.678571, 0.47619, 0, 0],
    "margin_rate_plan": [0.1, 0.1, 0.1, 0],
    "margin_rate_forecast": [0.038005, 0.14, 0, 0],
    "roi_plan": [0.285036, 0.186667, 0, 0],
    "roi_fact": [0.038005, 0.14, 0, 0],
    "margin_before_drr_plan": [0.15, 0.15, 0.15, 0],
    "margin_before_drr_fact": [0.07601, 0.24, 0, 0],
    "roi_before_drr_plan": [10.285036, 2.186667, 0, 0],
    "roi_before_drr_fact": [10.038005, 2.14, 0, 0],
    "drr_plan": [0.05, 0.05, 0.05, 0],
    "drr_fact": [0.038005, 0.1, 0, 0],
    "turnover_avg_days": [10, 2, 0, 0],
    "turnover": [N, 1.5, 0, 0],
    "turnover_mp": [N, 2, 0, 0],
    "ostatok_avg_days": [20, 20, N, N],
    "ostatok": [N, 20, N, 0],
    "ostatok_wb_v_puti": [N, 15, N, 0],
    "ostatok_ff": [N, 5, N, 0],
    "sales_avg_days": [2, 5, N, N],
    "sales": [2, 10, 0, N],
    "money_in_goods_avg_days": [3500, 3000, N, N],
    "money_in_goods_end_month": [N, 3000, N, 0],
    "gm_roi_year": [0.137143, 0.84, 0, 0],
    "gm_roi": [0.011429, 0.07, 0, 0],
    "avg_check": [526.25, 150, 0, 0],
    "sebes_1": [175, 150, 0, 0],
    "buyout": [65.25, 75, N, N],
    "sebes_2": [N, N, N, N],
    "revenue_plan": [3000, 2800, 2800, N],
    "runrate_2": [1071.428571, 1000, 1000, N],
    "revenue_forecast": [1052.5, 1500, 0, N],
    "revenue_fact": [1000, 1700, 0, N],
    "percent_plan_2": [0.357143, 0.357143, 0.357143, 0],
    "percent_fact_2": [0.350833, 0.535714, 0, 0],
    "tempo_2": [0.982333, 1.5, 0, 0],
}

# Expected weekly rows: (1, A), (5, A), (7, A), (7, B).
WEEKLY_EXPECTED = {
    "year": [2025, 2025, 2025, 2025],
    "week": [1, 5, 7, 7],
    "sku": ["A", "A", "A", "B"],
    "margin_plan": [380, 340, 140, 0],
    "margin_forecast": [80, 140, 110, 0],
    "runrate": [90, 230, 50, 0],
    "margin_cum_total": [70, 120, 100, 0],
    "percent_plan": [0.3, 0.766667, 0.178571, 0],
    "percent_fact": [0.233333, 0.4, 0.357143, 0],
    "tempo": [0.777778, 0.521739, 2, 0],
    "margin_rate_plan": [0.1, 0.1, 0.1, 0],
    "margin_rate_fact": [0.1, 0.109091, 0.111111, 0],
    "margin_before_drr_plan": [0.15, 0.15, 0.15, 0],
    "margin_before_drr_fact": [0.157143, 0.163636, 0.211111, 0],
    "drr_plan_pct": [0.05, 0.05, 0.05, 0],
    "drr_fact_pct": [0.057143, 0.054545, 0.1, 0],
    "turnover_avg_days": [5, 7.5, 3.333333, 0],
    "turnover": [3, 5, 2.5, 0],
    "turnover_mp": [5, 7.5, 3.333333, 0],
    "ostatok_avg_days": [10, 30, 20, N],
    "ostatok": [10, 30, 20, 0],
    "ostatok_wb_v_puti": [6, 20, 15, 0],
    "ostatok_ff": [4, 10, 5, 0],
    "sales_avg_days": [2, 4, 6, N],
    "sales": [2, 4, 6, 0],
    "money_in_goods_avg_days": [1000, 6000, 3000, N],
    "money_in_goods": [1000, 6000, 3000, 0],
    "roi_year": [0.96, 0.28, 0.44, 0],
    "roi": [0.08, 0.023333, 0.036667, 0],
    "avg_check": [400, 856.25, 100, 0],
    "sebes_1": [100, 200, 150, 0],
    "buyout_pct": [80, 297.5, 60, N],
    "revenue_plan": [3800, 3400, 1400, 0],
    "revenue_forecast": [800, 3425, 600, 0],
    "runrate_2": [3800, 3400, 550, 0],
    "revenue_cum_total": [800, 3425, 600, 0],
    "revenue_fact": [700, 1100, 900, 0],
    "percent_plan_2": [1.266667, 1.133333, 0.196429, 0],
    "percent_fact_2": [0.266667, 1.141667, 0.214286, 0],
    "tempo_2": [0.210526, 1.007353, 1.090909, 0],
    "prihod_rs_plan": [N, 900, N, N],
}


def _check(rows, expected):
    for name, values in expected.items():
        got = [r[name] for r in rows]
        for g, e in zip(got, values):
            if e is None or isinstance(e, (str, dt.date)):
                assert g == e, (name, got, values)
            else:
                assert g == pytest.approx(e, abs=1e-6), (name, got, values)


def test_monthly_golden(spark):
    plan = plan_frame(spark, GOLDEN)
    cat = catalog_frame(spark, [("A", "Shoes")])
    report = monthly_summary(plan, cat, year=2025, as_of=GOLDEN_AS_OF)
    assert tuple(report.columns) == MONTHLY_SUMMARY_COLUMNS
    rows = report.collect()
    assert len(rows) == 4
    _check(rows, MONTHLY_EXPECTED)


def test_weekly_golden(spark):
    plan = plan_frame(spark, GOLDEN)
    report = weekly_summary(plan, year=2025, as_of=GOLDEN_AS_OF)
    assert tuple(report.columns) == WEEKLY_SUMMARY_COLUMNS
    rows = report.collect()
    assert len(rows) == 4
    _check(rows, WEEKLY_EXPECTED)


def test_output_types(spark):
    plan = plan_frame(spark, GOLDEN)
    cat = catalog_frame(spark, [("A", "Shoes")])
    m = dict(monthly_summary(plan, cat, year=2025, as_of=GOLDEN_AS_OF).dtypes)
    w = dict(weekly_summary(plan, year=2025, as_of=GOLDEN_AS_OF).dtypes)
    assert (m["sku"], m["month"], m["end_of_month"], m["category"]) == ("string", "int", "date", "string")
    assert all(m[c] == "double" for c in MONTHLY_SUMMARY_COLUMNS[4:])
    assert (w["year"], w["week"], w["sku"]) == ("int", "int", "string")
    assert all(w[c] == "double" for c in WEEKLY_SUMMARY_COLUMNS[3:])
