"""Merged articles, clean days and what drives results, on small rows made up for the tests and against reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from planrollup import jobs
from planrollup.operators import articles, drivers, forecast
from planrollup.plans import article_sql
from planrollup.schema import CATALOG_SCHEMA, PLAN_EDITS_SCHEMA
from tests.compare import assert_same_rows, duck
from tests.test_alerts_and_drift import _plan

T = dt.datetime(2025, 3, 1, 12)
HOUR = dt.timedelta(hours=1)


def _catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_one_master_row_for_all_spellings(spark):
    plan = _plan(
        spark,
        [
            {"sku": "KPT-1", "barcode": "1", "date_text": "5.3.2025"},
            {"sku": "крт-1 ", "barcode": "2", "date_text": "31.02.2025"},  # Cyrillic letters
            {"sku": " kpt-1", "barcode": "2", "date_text": "01.12.2024"},
            {"sku": " ", "date_text": "01.01.2025"},
            {"sku": None, "date_text": "01.01.2025"},
            {"sku": "plan only", "date_text": None},
        ],
    )
    catalog = _catalog(
        spark,
        [
            ("KPT-1", "old", "b", 9, T),
            ("kpt-1", "null card", "b", None, T + HOUR),
            ("kpt-1", None, "b", 5, T + HOUR),
            ("kpt-1", "chosen", None, 5, T + HOUR),
            ("kpt-1", "chosen", "z", 5, T + HOUR),
            ("listed only", None, None, None, T),
        ],
    )
    found = {tuple(r) for r in articles.article_master(plan, catalog).collect()}
    assert found == {
        ("KPT-1", "chosen", "z", 5, True, 4, 2, dt.date(2024, 12, 1), dt.date(2025, 3, 5)),
        ("PLAN ONLY", None, None, None, False, 1, 0, None, None),
        ("LISTED ONLY", None, None, None, True, 1, 0, None, None),
    }


def test_clean_days_use_current_lines_and_newest_edits(spark):
    day = {"sku": "A", "date_text": "01.03.2025", "barcode": "1"}
    plan = _plan(
        spark,
        [
            day | {"line_id": 1, "loaded_at": T, "stock": "100", "revenue_plan": Decimal(100)},
            day | {"line_id": 2, "loaded_at": T + HOUR, "date_text": "1.3.2025", "stock": "7,5 шт.", "revenue_plan": Decimal(10)},
            day | {"line_id": 2, "loaded_at": T + HOUR, "date_text": "1.3.2025", "stock": "7,5 шт.", "revenue_plan": Decimal(10)},
            day | {"line_id": 3, "barcode": None, "stock": "1.2.3", "ads_fact": "-3", "sales_units": 4},
            day | {"line_id": 4, "date_text": "30.02.2025", "stock": "1000"},
        ],
    )
    edits = [
        (1, T, "a ", "1", "01.03.2025", "revenue_plan", "11"),
        (2, T + HOUR, "a ", "1", "01.03.2025", " Revenue_plan", "12,345"),
        (3, T, "A", None, "01.03.2025", "sales_units", None),
        (4, T, "A", None, "01.03.2025", "ads_fact", "unknown"),
        (5, T, "A", "other", "01.03.2025", "stock", "50"),
    ]
    log = spark.createDataFrame([(i, at, "anna", *rest) for i, at, *rest in edits], PLAN_EDITS_SCHEMA)
    (row,) = articles.clean_article_days(plan, log).collect()
    filled = {k: v for k, v in row.asDict().items() if v}
    assert filled == {"article": "A", "date": dt.date(2025, 3, 1), "lines": 2, "stock": 7.5, "revenue_plan": 12.345, "ads_fact": -3}


def test_buyout_rates_are_weighted_by_order_value(spark):
    line = {"sku": "a", "month": 3, "orders_fact": Decimal(100), "revenue_fact": Decimal(50), "buyout_pct": "80%"}
    plan = _plan(
        spark,
        [line, line | {"orders_fact": Decimal(300), "buyout_pct": "0,6"}]
        + [line | odd for odd in ({"orders_fact": None}, {"orders_fact": Decimal(0)}, {"revenue_fact": None}, {"buyout_pct": "-"}, {"month": 13})],
    )
    assert [tuple(r) for r in drivers.buyout_rate_accuracy(plan, 2025).collect()] == [("a", 3, 400, 260, 100, 65, 25, -40)]


def test_margin_effects_add_up_to_the_gap(spark):
    line = {"month": 3, "margin_plan": Decimal(200), "margin_forecast": Decimal(90), "ads_plan": "100", "ads_fact": "150", "orders_fact": Decimal(1000), "buyout_pct": "80"}
    plan = _plan(spark, [line | {"sku": "a", "revenue_plan": Decimal(1000)}, line | {"sku": "unplanned"}])
    found = {r.sku: tuple(r)[4:] for r in drivers.margin_gap_drivers(plan, 2025).collect()}
    assert found == {"a": (-110, -60, 0, -50), "unplanned": (-110, 0, -60, -50)}


def test_ad_response_compares_an_article_only_with_itself(spark):
    rows = []
    for i in range(10):
        day = f"{i + 1:02d}.03.2025"
        rows.append({"sku": "small", "date_text": day, "ads_fact": f"{i % 3}", "revenue_fact": Decimal(100 + 2 * (i % 3))})
        rows.append({"sku": "large", "date_text": day, "ads_fact": f"{1000 + i % 4}", "revenue_fact": Decimal(9000 + 2 * (i % 4))})
        rows.append({"sku": "steady", "date_text": day, "ads_fact": "0,1", "revenue_fact": Decimal(i)})
    latest = _catalog(spark, [("small", "c", None, 1, T), ("large", "c", None, 1, T)]).select("sku", "category")
    plan = _plan(spark, [r | {"line_id": i} for i, r in enumerate(rows)])
    found = {r.category: r for r in drivers.ad_spend_response(plan, latest, 2025).collect()}
    assert (found["c"].articles, found["c"].article_days) == (2, 20)
    assert (found["c"].revenue_per_ad_rouble, found["c"].explained) == (pytest.approx(2), pytest.approx(1))
    assert tuple(found[None]) == (None, 1, 10, None, None)


def test_forecast_errors_per_category(spark):
    rows = [("a", dt.date(2025, 11, 1), 3.0, 5.0), ("a", dt.date(2025, 11, 2), 6.0, 5.0), ("b", dt.date(2025, 11, 1), 2.0, 0.0), ("c", dt.date(2025, 12, 1), 1.0, 0.0)]
    made = spark.createDataFrame(rows, "sku string, date date, predicted_units double, units double")
    latest = spark.createDataFrame([("a", "x"), ("b", "x")], "sku string, category string")
    found = {tuple(r) for r in forecast.accuracy_by_category(made, latest).collect()}
    assert found == {("x", 11, 3, 10, 11.0, 5.0, 0.5, 0.1), (None, 12, 1, 0, 1.0, 1.0, None, None)}


def test_forecast_errors_cover_every_forecast_day(spark, data_root):
    tables = f"{data_root}/sf0.001"
    total = jobs.forecast_accuracy_by_category(spark, tables).agg(F.sum("article_days"), F.sum("predicted_units")).first()
    predicted = jobs.units_forecast(spark, tables).agg(F.count("*"), F.sum("predicted_units")).first()
    assert total[0] == predicted[0] and total[1] == pytest.approx(predicted[1])


CASES = {
    "article_master": (jobs.article_master, article_sql.ARTICLE_MASTER_SQL),
    "clean_article_days": (jobs.clean_article_days, article_sql.CLEAN_ARTICLE_DAYS_SQL),
    "buyout_rate_accuracy": (jobs.buyout_rate_accuracy, article_sql.BUYOUT_RATE_ACCURACY_SQL),
    "margin_gap_drivers": (jobs.margin_gap_drivers, article_sql.MARGIN_GAP_DRIVERS_SQL),
    "ad_spend_response": (jobs.ad_spend_response, article_sql.AD_SPEND_RESPONSE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, data_root, name, scale):
    job, sql = CASES[name]
    folder = f"{data_root}/{scale}"
    expected = duck(folder).execute(sql)
    result = job(spark, folder)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall(), tol=1e-7)
