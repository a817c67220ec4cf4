"""Jobs that keep stored results current, stopped and started again, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import uuid
from decimal import Decimal

import pytest

from planrollup import jobs
from planrollup.operators import coverage
from planrollup.plans import change_sql, nightly
from planrollup.schema import PLAN_EDITS_SCHEMA
from planrollup.streaming import jobs as streams
from planrollup.streaming import sessions
from tests.compare import assert_same_rows, duck
from tests.test_alerts_and_drift import _plan


def test_nightly_totals_take_back_corrected_lines(spark):
    night = [dt.datetime(2025, 3, day, 12) for day in range(1, 5)]
    line = {"sku": "a", "date_text": "01.03.2025", "month": 3}
    rows = [
        line | {"line_id": 1, "loaded_at": night[0], "revenue_plan": Decimal(10)},
        line | {"line_id": 2, "loaded_at": night[0], "barcode": "b", "revenue_plan": Decimal(5)},
        line | {"line_id": 3, "loaded_at": night[1], "revenue_plan": Decimal(99)},
        line | {"line_id": 4, "loaded_at": night[1] + dt.timedelta(hours=1), "revenue_plan": Decimal(7)},
        line | {"line_id": 5, "loaded_at": night[2], "month": 4, "revenue_plan": Decimal(8)},
        line | {"line_id": 6, "loaded_at": night[3], "barcode": "b", "month": 13},
    ]
    expected = {
        (1, 3): (2, 0, 2, 15),
        (2, 3): (1, 1, 2, 12),
        (3, 3): (0, 1, 1, 5),
        (3, 4): (1, 0, 1, 8),
        (4, 3): (0, 1, 0, 0),
    }
    plan = _plan(spark, [*rows, rows[0]])
    for stops in ([None], [night[0].date(), night[1].date(), night[1].date(), None]):
        tables = f"nightly_test.t{uuid.uuid4().hex[:8]}"
        for last in stops:
            found = nightly.nightly_totals_refresh(spark, plan, tables, 2025, last)
        assert {(r.night.day, r.month): (r.added, r.removed, r.lines, r.revenue_plan) for r in found.collect()} == expected


def test_a_stopped_night_is_taken_in_again_whole(spark):
    """Partitions written by a run that died before it recorded the night are replaced."""
    plan = _plan(spark, [{"sku": "a", "date_text": f"0{i}.03.2025", "month": 3, "line_id": i, "loaded_at": dt.datetime(2025, 3, i)} for i in (1, 2)])
    tables = f"nightly_test.t{uuid.uuid4().hex[:8]}"
    first = nightly.nightly_totals_refresh(spark, plan, tables, 2025, dt.date(2025, 3, 1)).collect()
    progress = spark.table(f"{tables}_progress").collect()
    nightly.nightly_totals_refresh(spark, plan, tables, 2025)
    spark.createDataFrame(progress, "night date").write.mode("overwrite").insertInto(f"{tables}_progress")
    spark.catalog.refreshTable(f"{tables}_progress")
    again = nightly.nightly_totals_refresh(spark, plan, tables, 2025).collect()
    assert len(first) == 1 and sorted(r.lines for r in again) == [1, 2]


def test_stock_runs_out_on_the_day_that_sells_more_than_is_left(spark):
    def line(sku, date, **others):
        return {"sku": sku, "date_text": date} | others

    rows = [
        line("out", "15.06.2025", stock_ff="4,5", stock_mp="5 шт.", sales_units=100),
        line("out", "16.06.2025", sales_units=9),
        line("out", "17.6.2025", sales_units=-2),
        line("out", "18.06.2025", barcode="x", sales_units=2),
        line("out", "19.06.2025", sales_units=1),
        line("out", "20.06.2025", sales_units=-9),
        line("enough", "15.06.2025", stock_ff="3"),
        line("enough", "20.06.2025", sales_units=3),
        line("none", "15.06.2025"),
        line("none", "16.06.2025", sales_units=1),
        line("unknown", "16.06.2025", sales_units=1),
        line("returned", "15.06.2025"),
        line("returned", "16.06.2025", sales_units=-1),
    ]
    rows = [{"line_id": i} | r for i, r in enumerate(rows)]
    rows.append(line("enough", "15.06.2025", line_id=99, stock_ff="1", loaded_at=dt.datetime(2024, 1, 1)))
    found = {r.sku: tuple(r)[1:] for r in coverage.stock_runout_dates(_plan(spark, rows), 2025, dt.date(2025, 6, 16)).collect()}
    assert found == {
        "out": (9.5, dt.date(2025, 6, 19), 3, 0.0),
        "enough": (3, None, None, 0),
        "none": (0, dt.date(2025, 6, 16), 0, 1),
        "returned": (0, None, None, 0),
    }


def test_late_edits_extend_and_join_sessions(spark, scratch_dir):
    start = dt.datetime(2025, 3, 1, 23, 50)

    def edit(number, minutes, editor="anna", value="1"):
        return (number, start + dt.timedelta(minutes=minutes), editor, None, None, None, "stock", value)

    batches = [
        [edit(1, 0), edit(2, 30), edit(3, 75, value=None), edit(4, 500), edit(5, 0, "ivan")],
        [edit(1, 0), edit(6, 10), edit(7, 75 + 31)],
        [edit(8, 45, value=None), edit(9, 1000, "ivan")],
    ]
    table = f"stream_test.sessions_{uuid.uuid4().hex[:8]}"
    shown = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PLAN_EDITS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/edits/part_{i}")
        log = sessions.distinct_edits(streams.read_landing(spark, f"{scratch_dir}/edits/*", PLAN_EDITS_SCHEMA))
        streams.process_available(log, sessions.keep_sessions(table), table, f"{scratch_dir}/progress")
        found = sessions.current_sessions(spark.table(table)).collect()
        shown.append(sorted((r.editor, *[(t - start).seconds // 60 for t in (r.session_start, r.session_end)], r.edits, r.cleared) for r in found))
    ivan = ("ivan", 0, 0, 1, 0)
    assert shown[0] == [("anna", 0, 30, 2, 0), ("anna", 75, 75, 1, 1), ("anna", 500, 500, 1, 0), ivan]
    assert shown[1] == [("anna", 0, 30, 3, 0), ("anna", 75, 75, 1, 1), ("anna", 106, 106, 1, 0), ("anna", 500, 500, 1, 0), ivan]
    assert shown[2] == [("anna", 0, 75, 5, 2), ("anna", 106, 106, 1, 0), ("anna", 500, 500, 1, 0), ivan, ("ivan", 1000, 1000, 1, 0)]


RUN_STREAMS = """
import sys
from pyspark.sql import SparkSession
from planrollup import jobs
root, tables = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.sql.session.timeZone", "UTC").config("spark.sql.warehouse.dir", root + "/warehouse")
    .config("spark.checkpoint.dir", root + "/checkpoints").getOrCreate())
names = ["monthly_totals", "daily_plan_totals", "latest_cell_values", "edit_counts_hourly", "edit_sessions"]
print("COUNTS", [getattr(jobs, "stream_" + name)(spark, tables).count() for name in names],
    sum(r.lines for r in jobs.stream_monthly_totals(spark, tables).collect()), flush=True)
"""


def test_streams_go_on_in_another_process(spark, scratch_dir):
    """A second process finds the results of the first, also for files that are no longer there."""
    tables = f"{scratch_dir}/tables"
    at = dt.datetime(2025, 3, 1, 12)
    counts = []
    for i in (1, 2):
        for name in ("sales_plan", "plan_edits"):
            if i == 2:
                os.rename(f"{tables}/{name}_1.parquet", f"{scratch_dir}/{name}_gone.parquet")
        line = {"sku": f"s{i}", "date_text": f"0{i}.03.2025", "month": 3, "line_id": i}
        _plan(spark, [line, line | {"sku": "s"}]).coalesce(1).write.parquet(f"{tables}/sales_plan_{i}.parquet")
        edits = [(i, at + dt.timedelta(hours=i), "anna", "s", None, f"0{i}.03.2025", "stock", "1")]
        spark.createDataFrame(edits, PLAN_EDITS_SCHEMA).coalesce(1).write.parquet(f"{tables}/plan_edits_{i}.parquet")
        done = subprocess.run([sys.executable, "-c", RUN_STREAMS, scratch_dir, tables], capture_output=True, text=True, timeout=300, cwd=os.getcwd())
        counts += [line for line in done.stdout.splitlines() if line.startswith("COUNTS")] or [done.stderr[-2000:]]
    assert counts == ["COUNTS [2, 1, 1, 1, 1] 2", "COUNTS [3, 2, 2, 2, 2] 4"]


CASES = {
    "nightly_totals_refresh": (jobs.nightly_totals_refresh, change_sql.NIGHTLY_TOTALS_REFRESH_SQL),
    "stream_edit_sessions": (jobs.stream_edit_sessions, change_sql.STREAM_EDIT_SESSIONS_SQL),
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
