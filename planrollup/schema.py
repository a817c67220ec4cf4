"""Names and types of the plan tables and of the two published reports.

The sales plan is a spreadsheet import: one line per article (``sku``), size
barcode and day.  Five money columns and the unit forecast are stored as
numbers; the other eleven measures are kept as typed text and read by the
cleaners in :mod:`planrollup.functions.numbers`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

#: Measures stored as numbers: money in roubles, plus forecast units bought out.
NUMERIC_MEASURES = (
    "margin_plan",
    "margin_forecast",
    "revenue_plan",
    "orders_fact",
    "revenue_fact",
    "sales_units",
)

#: Measures stored as typed text.
TEXT_MEASURES = (
    "buyout_pct",
    "ads_plan",
    "ads_fact",
    "stock",
    "stock_ff",
    "stock_mp",
    "unit_cost",
    "stock_value",
    "runrate_src",
    "margin_fact",
    "cash_in_plan",
)

#: Every measure column, in table order (margin_plan to cash_in_plan).
MEASURES = NUMERIC_MEASURES + TEXT_MEASURES

SALES_PLAN_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("load_id", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("sku", StringType()),
        StructField("barcode", StringType()),
        StructField("date_text", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("margin_plan", MONEY),
        StructField("margin_forecast", MONEY),
        StructField("revenue_plan", MONEY),
        StructField("orders_fact", MONEY),
        StructField("revenue_fact", MONEY),
        StructField("sales_units", LongType()),
    ]
    + [StructField(c, StringType()) for c in TEXT_MEASURES]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("sku", StringType()),
        StructField("category", StringType()),
        StructField("brand", StringType()),
        StructField("nm_id", LongType()),
        StructField("updated_at", TimestampType()),
    ]
)

PLAN_LOADS_SCHEMA = StructType(
    [
        StructField("load_id", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("uploaded_by", StringType()),
        StructField("source_file", StringType()),
        StructField("sheet_name", StringType()),
    ]
)

PLAN_EDITS_SCHEMA = StructType(
    [
        StructField("edit_id", LongType()),
        StructField("edited_at", TimestampType()),
        StructField("editor", StringType()),
        StructField("sku", StringType()),
        StructField("barcode", StringType()),
        StructField("date_text", StringType()),
        StructField("field", StringType()),
        StructField("value", StringType()),
    ]
)

#: Identity of a plan line across imports; a NULL barcode equals a NULL barcode.
LINE_KEY = ("sku", "barcode", "date_text")

#: Columns of the monthly plan-versus-actual report, in published order.
MONTHLY_SUMMARY_COLUMNS = (
    "sku",
    "month",
    "end_of_month",
    "category",
    "margin_plan",
    "margin_forecast",
    "runrate",
    "percent_plan",
    "percent_fact",
    "tempo",
    "margin_rate_plan",
    "margin_rate_forecast",
    "roi_plan",
    "roi_fact",
    "margin_before_drr_plan",
    "margin_before_drr_fact",
    "roi_before_drr_plan",
    "roi_before_drr_fact",
    "drr_plan",
    "drr_fact",
    "turnover_avg_days",
    "turnover",
    "turnover_mp",
    "ostatok_avg_days",
    "ostatok",
    "ostatok_wb_v_puti",
    "ostatok_ff",
    "sales_avg_days",
    "sales",
    "money_in_goods_avg_days",
    "money_in_goods_end_month",
    "gm_roi_year",
    "gm_roi",
    "avg_check",
    "sebes_1",
    "buyout",
    "sebes_2",
    "revenue_plan",
    "runrate_2",
    "revenue_forecast",
    "revenue_fact",
    "percent_plan_2",
    "percent_fact_2",
    "tempo_2",
)

#: Columns of the weekly report, in published order.
WEEKLY_SUMMARY_COLUMNS = (
    "year",
    "week",
    "sku",
    "margin_plan",
    "margin_forecast",
    "runrate",
    "margin_cum_total",
    "percent_plan",
    "percent_fact",
    "tempo",
    "margin_rate_plan",
    "margin_rate_fact",
    "margin_before_drr_plan",
    "margin_before_drr_fact",
    "drr_plan_pct",
    "drr_fact_pct",
    "turnover_avg_days",
    "turnover",
    "turnover_mp",
    "ostatok_avg_days",
    "ostatok",
    "ostatok_wb_v_puti",
    "ostatok_ff",
    "sales_avg_days",
    "sales",
    "money_in_goods_avg_days",
    "money_in_goods",
    "roi_year",
    "roi",
    "avg_check",
    "sebes_1",
    "buyout_pct",
    "revenue_plan",
    "revenue_forecast",
    "runrate_2",
    "revenue_cum_total",
    "revenue_fact",
    "percent_plan_2",
    "percent_fact_2",
    "tempo_2",
    "prihod_rs_plan",
)
