"""Small hand-built plan tables for tests.

The golden case has seven lines for year 2025 reported as of 2025-02-11: the
snapshot day is 10 February, the monthly run-rate factor 10/28 and the weekly
one 11/28.  r1 and r5 share ISO week 1 across the year end, r2 and r3 share
week 5 across a month end, r2 carries a loss and a decimal comma, r6 has only
NULL measures and no catalogue row, and r7 belongs to another year.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from planrollup.schema import CATALOG_SCHEMA, SALES_PLAN_SCHEMA

GOLDEN_AS_OF = dt.date(2025, 2, 11)
LOADED_AT = dt.datetime(2025, 1, 1, 0, 0, 0)

#: Columns of a golden line after the three identity columns and the barcode.
_FIELDS = (
    "sku date_text year month margin_plan margin_forecast revenue_plan orders_fact revenue_fact "
    "sales_units buyout_pct ads_plan ads_fact stock stock_ff stock_mp unit_cost stock_value "
    "runrate_src margin_fact cash_in_plan"
).split()

GOLDEN = [
    ("A", "02.01.2025", 2025, 1, 100, 80, 1000, 1000, 700, 2, "80%", "50", "40", "10", "4", "6", "100", "1 000", "90", "70", "500"),
    ("A", "31.01.2025", 2025, 1, 200, -40, 2000, 500, 300, 0, "50,5%", "100", "-", "30", "10", "20", "200", "6 000", "180", "-30", "900"),
    ("A", "01.02.2025", 2025, 2, 140, 100, 1400, 1000, 800, 4, "90%", "70", "60", "0", "0", "0", "300", "", "50", "90", "100"),
    ("A", "10.02.2025", 2025, 2, 140, 110, 1400, 1000, 900, 6, "60%", "70", "90", "20", "5 шт.", "15", "150", "3 000", "50", "100", "100"),
    ("A", "30.12.2025", 2025, 12, 280, 0, 2800, 0, 0, 0, "", "140", None, "0", None, None, None, None, None, None, None),
    ("B", "10.02.2025", 2025, 2, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ("A", "31.12.2024", 2024, 12, 999, 999, 999, 999, 999, 999, "99%", "9", "9", "9", "9", "9", "9", "9", "9", "9", "9"),
]


def _money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def plan_frame(spark: SparkSession, rows: list[tuple], first_line_id: int = 1) -> DataFrame:
    """A sales plan from tuples laid out like ``GOLDEN``; ids are assigned in order."""
    out = []
    for i, values in enumerate(rows):
        rec = dict(zip(_FIELDS, values))
        for c in ("margin_plan", "margin_forecast", "revenue_plan", "orders_fact", "revenue_fact"):
            rec[c] = _money(rec[c])
        out.append(
            (first_line_id + i, 1, LOADED_AT, rec["sku"], None, *[rec[c] for c in _FIELDS[1:]])
        )
    return spark.createDataFrame(out, SALES_PLAN_SCHEMA)


def catalog_frame(spark: SparkSession, rows: list[tuple[str, str | None]]) -> DataFrame:
    stamp = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(sku, cat, None, None, stamp) for sku, cat in rows], CATALOG_SCHEMA
    ).select("sku", "category")
