"""Edits of the plan table, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from planrollup import jobs
from planrollup.schema import PLAN_EDITS_SCHEMA, SALES_PLAN_SCHEMA


def _write(spark, folder, name, schema, rows):
    full = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_edits_reach_lines_imported_after_the_first_run(spark, scratch_dir):
    def line(number, sku, day, stock):
        loaded = dt.datetime(2025, 1, day)
        return {"line_id": number, "sku": sku, "barcode": "b", "date_text": "02.01.2025", "loaded_at": loaded, "stock": stock}

    def edit(number, sku):
        at = dt.datetime(2025, 3, 1)
        return {"edit_id": number, "edited_at": at, "sku": sku, "barcode": "b", "date_text": "02.01.2025", "field": "ads_plan", "value": "7"}

    lines = [line(1, "A", 1, "10"), line(2, "B", 1, "20")]
    _write(spark, scratch_dir, "plan_edits", PLAN_EDITS_SCHEMA, [edit(1, "A"), edit(2, "C"), edit(3, "D")])
    _write(spark, scratch_dir, "sales_plan", SALES_PLAN_SCHEMA, lines)
    assert {r.sku for r in jobs.apply_plan_edits(spark, scratch_dir).collect()} == {"A"}
    _write(spark, scratch_dir, "sales_plan", SALES_PLAN_SCHEMA, [*lines, line(3, "A", 5, "11"), line(4, "C", 5, "30")])
    assert {r.sku for r in jobs.apply_plan_edits(spark, scratch_dir).collect()} == {"A", "C"}
    table = spark.table(f"plan_current.sales_plan_{jobs._tag(scratch_dir)}")
    found = {r.sku: (r.line_id, r.stock, r.ads_plan, r.versions) for r in table.collect()}
    assert found == {"A": (3, "11", "7", 2), "B": (2, "20", None, 1), "C": (4, "30", "7", 1)}
