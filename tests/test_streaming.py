"""Streamed totals equal batch totals after several micro-batches and a restart."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from planrollup.schema import PLAN_EDITS_SCHEMA, SALES_PLAN_SCHEMA
from planrollup.streaming import jobs as streams
from tests.plan_rows import plan_frame


def _line(sku, month, margin, day=15):
    return (sku, f"{day:02d}.{month:02d}.2025", 2025, month, margin, None, 10, *[None] * 14)


def _batch_totals(plan):
    return {
        (r.sku, r.month): (r.margin_plan, r.lines)
        for r in streams.monthly_totals_updates(plan, 2025).collect()
    }


def _stream_totals(spark, table):
    return {(r.sku, r.month): (r.margin_plan, r.lines) for r in spark.table(table).collect()}


def test_monthly_totals_across_batches_and_restart(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    imports = [
        [_line("A", 1, 10), _line("B", 1, 5), _line("A", 2, 7)],
        [_line("A", 1, 3), _line("C", 3, 1), _line(None, 3, 2)],  # A/1 grows; a NULL sku is a key too
        [_line("B", 1, -5), _line("A", 2, 1, day=16)],  # a late import for earlier months
    ]
    frames = [plan_frame(spark, rows, first_line_id=100 * i) for i, rows in enumerate(imports)]
    table = f"stream_test.monthly_{uuid.uuid4().hex[:8]}"
    checkpoint = f"{scratch_dir}/checkpoint"

    def run():
        source = streams.read_landing(spark, landing, SALES_PLAN_SCHEMA, max_files_per_trigger=1)
        updates = streams.monthly_totals_updates(source, 2025)
        streams.run_to_completion(updates, table, ["sku", "month"], checkpoint, "month")

    for i, frame in enumerate(frames[:2]):
        frame.coalesce(1).write.parquet(f"{landing}/import_{i}")
    # each import is a sub-folder of the landing folder
    landing = f"{landing}/*"
    run()
    first_two = frames[0].unionByName(frames[1])
    assert _stream_totals(spark, table) == _batch_totals(first_two)

    frames[2].coalesce(1).write.parquet(f"{scratch_dir}/landing/import_2")
    run()
    everything = first_two.unionByName(frames[2])
    assert _stream_totals(spark, table) == _batch_totals(everything)
    assert spark.table(table).where(F.col("month") == 1).count() == 2


def test_latest_cell_values_ignore_arrival_order(spark, scratch_dir):
    import datetime as dt

    t = dt.datetime(2025, 3, 1, 12, 0)
    edits = [
        (1, t, "anna", "S1", None, "01.03.2025", "stock", "5"),
        (2, t + dt.timedelta(hours=2), "anna", "S1", None, "01.03.2025", "Stock ", "7"),
        (3, t + dt.timedelta(hours=1), "ivan", "S1", None, "01.03.2025", "stock", "6"),  # arrives last but is older
        (4, t, "ivan", "S2", "b", "02.03.2025", "ads_plan", "1"),
    ]
    landing = f"{scratch_dir}/edits"
    for i, chunk in enumerate([edits[:2], edits[2:]]):
        spark.createDataFrame(chunk, PLAN_EDITS_SCHEMA).coalesce(1).write.parquet(f"{landing}/part_{i}")
    table = f"stream_test.cells_{uuid.uuid4().hex[:8]}"
    source = streams.read_landing(spark, f"{landing}/*", PLAN_EDITS_SCHEMA, max_files_per_trigger=1)
    updates = streams.latest_cell_values_updates(source)
    keys = ["sku", "barcode", "date_text", "field"]
    streams.run_to_completion(updates, table, keys, f"{scratch_dir}/cp", "date_text")
    got = {(r.sku, r.field): (r.value, r.edit_id) for r in spark.table(table).collect()}
    assert got == {("S1", "stock"): ("7", 2), ("S2", "ads_plan"): ("1", 4)}
