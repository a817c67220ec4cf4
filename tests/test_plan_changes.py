"""Edit sizes, restated totals and the weekly report's history, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from planrollup import jobs
from planrollup.operators import changes
from planrollup.plans import change_sql
from planrollup.plans.weekly import weekly_summary
from planrollup.plans.weekly_history import weekly_history_backfill
from planrollup.schema import PLAN_EDITS_SCHEMA, WEEKLY_SUMMARY_COLUMNS
from tests.compare import assert_same_rows, duck
from tests.test_alerts_and_drift import _plan

T = dt.datetime(2025, 3, 1, 12)
HOUR = dt.timedelta(hours=1)


def _edits(spark, rows):
    return spark.createDataFrame([(i, at, "anna", sku, code, "01.03.2025", field, value) for i, at, sku, code, field, value in rows], PLAN_EDITS_SCHEMA)


def test_each_edit_shows_the_value_before_and_after(spark):
    plan = _plan(
        spark,
        [
            {"sku": "a", "date_text": "01.03.2025", "line_id": 1, "loaded_at": T, "stock": "1 000,5 шт.", "margin_plan": Decimal("-7.50")},
            {"sku": "a", "date_text": "01.03.2025", "line_id": 2, "loaded_at": T + 4 * HOUR, "stock": None},
            {"sku": "a", "date_text": "01.03.2025", "line_id": 3, "loaded_at": T + 6 * HOUR, "stock": "8"},
        ],
    )
    edits = _edits(
        spark,
        [
            (1, T - HOUR, "a", None, "stock", "3"),
            (2, T, "a", None, " Stock", "- 2,5"),
            (3, T, "a", None, "stock", "4"),
            (3, T, "a", None, "stock", "4"),
            (4, T + 5 * HOUR, "a", None, "stock", "5"),
            (5, T + 6 * HOUR, "a", None, "stock", None),
            (6, T + 7 * HOUR, "a", None, "stock", "1.2.3"),
            (7, T, "a", None, "margin_plan", "1"),
            (8, T, "a", "b", "stock", "1"),
            (9, T, None, None, "stock", "1"),
            (10, T, "a", None, "barcode", "1"),
        ],
    )
    found = {r.edit_id: (r.source, r.old_number, r.new_number, r.change) for r in changes.edit_value_changes(edits, plan).collect()}
    assert found == {
        1: ("none", None, 3, None),
        2: ("import", 1000.5, -2.5, -1003),
        3: ("edit", -2.5, 4, 6.5),
        4: ("import", None, 5, None),
        5: ("import", 8, None, None),
        6: ("edit", None, None, None),
        7: ("import", -7.5, 1, 8.5),
        8: ("none", None, 1, None),
    }


def test_restated_totals_split_into_their_causes(spark):
    day = {"sku": "a", "date_text": "01.03.2025", "month": 3}
    plan = _plan(
        spark,
        [
            day | {"line_id": 1, "loaded_at": T, "revenue_plan": Decimal(10)},
            day | {"line_id": 1, "loaded_at": T, "revenue_plan": Decimal(10)},
            day | {"line_id": 2, "loaded_at": T + HOUR, "revenue_plan": Decimal(7)},
            day | {"line_id": 3, "barcode": "b", "revenue_plan": Decimal(100)},
            {"sku": "a", "month": 3, "line_id": 4, "revenue_plan": Decimal(1000)},
            {"sku": "a", "month": 3, "line_id": 5, "revenue_plan": Decimal(1000)},
            day | {"line_id": 6, "month": 13, "revenue_plan": Decimal(5)},
        ],
    )
    edits = _edits(spark, [(1, T, "a", "b", "revenue_plan", "90,5"), (2, T, "a", "b", "sales_units", None), (3, T, "a", "c", "revenue_plan", "1")])
    found = {r.measure: tuple(r)[3:] for r in changes.report_restatement(plan, edits, 2025).collect()}
    # line 6 is the newest under its key only by id, but counts in no month
    assert found.pop("revenue_plan") == (2127, -10, -10, -9.5, 2097.5)
    assert found == {m: (0, 0, 0, 0, 0) for m in ("margin_plan", "margin_forecast", "revenue_fact", "sales_units")}


def test_weekly_history_equals_reports_from_the_lines_known_by_then(spark, data_root):
    plan = jobs.sales_plan(spark, f"{data_root}/sf0.001").cache()
    history = weekly_history_backfill(plan, year=2025).cache()
    for as_of in (dt.date(2025, 1, 1), dt.date(2025, 2, 28), dt.date(2025, 7, 14), dt.date(2025, 12, 31)):
        known = plan.where(F.to_date("loaded_at") <= F.lit(as_of))
        expected = weekly_summary(known, year=2025, as_of=as_of).select(*WEEKLY_SUMMARY_COLUMNS).collect()
        assert_same_rows(history.where(F.col("as_of") == F.lit(as_of)).drop("as_of").collect(), [tuple(r) for r in expected])
    assert history.where("as_of not between '2025-01-01' and '2025-12-31'").count() == 0


def test_weekly_history_reads_the_plan_once(spark, scratch_dir):
    _plan(spark, [{"sku": "a", "date_text": "01.03.2025"}]).write.parquet(f"{scratch_dir}/plan")
    history = weekly_history_backfill(spark.read.parquet(f"{scratch_dir}/plan"), year=2025)
    assert "FileScan parquet" not in history._jdf.queryExecution().executedPlan().toString()
    assert history.count() == 365


def test_weekly_history_takes_its_states_from_the_first_aggregation(spark):
    plan = _plan(spark, [{"sku": "a", "date_text": "31.03.2025", "loaded_at": T}, {"sku": "a", "date_text": "01.04.2025", "loaded_at": T}])
    history = weekly_history_backfill(plan, year=2025)
    assert "HashAggregate" not in history._jdf.queryExecution().executedPlan().toString()
    # one week in two months, imported on one day, is one row per reporting date
    assert history.where("as_of = '2025-03-01'").count() == 1


CASES = {
    "edit_value_changes": (jobs.edit_value_changes, change_sql.EDIT_VALUE_CHANGES_SQL),
    "report_restatement": (jobs.report_restatement, change_sql.REPORT_RESTATEMENT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, data_root, name, scale):
    job, sql = CASES[name]
    folder = f"{data_root}/{scale}"
    expected = duck(folder).execute(sql)
    result = job(spark, folder)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())
