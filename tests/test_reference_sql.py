"""Every job with a reference query returns the same rows as that query on the tables."""

from __future__ import annotations

import pytest

from planrollup import jobs
from planrollup.plans import monthly_sql as msql
from planrollup.plans import other_sql as osql
from planrollup.plans import weekly_sql as wsql
from tests.compare import assert_same_rows, duck

CASES = {
    "monthly_summary": (jobs.monthly_summary, msql.MONTHLY_SUMMARY_SQL),
    "monthly_totals": (jobs.monthly_totals, msql.MONTHLY_TOTALS_SQL),
    "forecast_revenue_month": (jobs.forecast_revenue_month, msql.FORECAST_REVENUE_MONTH_SQL),
    "positive_means": (jobs.positive_means, msql.POSITIVE_MEANS_SQL),
    "weighted_unit_cost_month": (jobs.weighted_unit_cost_month, msql.WEIGHTED_UNIT_COST_MONTH_SQL),
    "snapshot_balances": (jobs.snapshot_balances, msql.SNAPSHOT_BALANCES_SQL),
    "monthly_run_rate": (jobs.monthly_run_rate, msql.MONTHLY_RUN_RATE_SQL),
    "plan_attainment_month": (jobs.plan_attainment_month, msql.PLAN_ATTAINMENT_MONTH_SQL),
    "pace_month": (jobs.pace_month, msql.PACE_MONTH_SQL),
    "margin_rates_month": (jobs.margin_rates_month, msql.MARGIN_RATES_MONTH_SQL),
    "ad_spend_share_month": (jobs.ad_spend_share_month, msql.AD_SPEND_SHARE_MONTH_SQL),
    "revenue_roi_month": (jobs.revenue_roi_month, msql.REVENUE_ROI_MONTH_SQL),
    "stock_cover_month": (jobs.stock_cover_month, msql.STOCK_COVER_MONTH_SQL),
    "inventory_return_month": (jobs.inventory_return_month, msql.INVENTORY_RETURN_MONTH_SQL),
    "average_check_month": (jobs.average_check_month, msql.AVERAGE_CHECK_MONTH_SQL),
    "attach_category": (jobs.attach_category, msql.ATTACH_CATEGORY_SQL),
    "month_end_labels": (jobs.month_end_labels, msql.MONTH_END_LABELS_SQL),
    "filter_report_months": (jobs.filter_report_months, msql.FILTER_REPORT_MONTHS_SQL),
    "filter_report_year": (jobs.filter_report_year, msql.FILTER_REPORT_YEAR_SQL),
    "clean_decimal_comma": (jobs.clean_decimal_comma, msql.CLEAN_DECIMAL_COMMA_SQL),
    "load_catalog": (jobs.load_catalog_rows, msql.LOAD_CATALOG_SQL),
    "weekly_summary": (jobs.weekly_summary, wsql.WEEKLY_SUMMARY_SQL),
    "weekly_totals": (jobs.weekly_totals, wsql.WEEKLY_TOTALS_SQL),
    "forecast_revenue_week": (jobs.forecast_revenue_week, wsql.FORECAST_REVENUE_WEEK_SQL),
    "nonzero_means": (jobs.nonzero_means, wsql.NONZERO_MEANS_SQL),
    "weighted_unit_cost_week": (jobs.weighted_unit_cost_week, wsql.WEIGHTED_UNIT_COST_WEEK_SQL),
    "month_end_receipts": (jobs.month_end_receipts, wsql.MONTH_END_RECEIPTS_SQL),
    "week_owning_month": (jobs.week_owning_month, wsql.WEEK_OWNING_MONTH_SQL),
    "weekly_run_rate": (jobs.weekly_run_rate, wsql.WEEKLY_RUN_RATE_SQL),
    "attach_month_plan": (jobs.attach_month_plan, wsql.ATTACH_MONTH_PLAN_SQL),
    "plan_attainment_week": (jobs.plan_attainment_week, wsql.PLAN_ATTAINMENT_WEEK_SQL),
    "pace_week": (jobs.pace_week, wsql.PACE_WEEK_SQL),
    "margin_rates_week": (jobs.margin_rates_week, wsql.MARGIN_RATES_WEEK_SQL),
    "ad_spend_share_week": (jobs.ad_spend_share_week, wsql.AD_SPEND_SHARE_WEEK_SQL),
    "stock_cover_week": (jobs.stock_cover_week, wsql.STOCK_COVER_WEEK_SQL),
    "inventory_return_week": (jobs.inventory_return_week, wsql.INVENTORY_RETURN_WEEK_SQL),
    "average_check_week": (jobs.average_check_week, wsql.AVERAGE_CHECK_WEEK_SQL),
    "month_plan_totals": (jobs.month_plan_totals, wsql.MONTH_PLAN_TOTALS_SQL),
    "plan_calendar": (jobs.plan_calendar, wsql.PLAN_CALENDAR_SQL),
    "clean_digits_only": (jobs.clean_digits_only, wsql.CLEAN_DIGITS_ONLY_SQL),
    "category_monthly_rollup": (jobs.category_monthly_rollup, osql.CATEGORY_MONTHLY_ROLLUP_SQL),
    "weekly_monthly_reconciliation": (
        jobs.weekly_monthly_reconciliation,
        osql.WEEKLY_MONTHLY_RECONCILIATION_SQL,
    ),
    "validate_sales_plan": (jobs.validate_sales_plan, osql.VALIDATE_SALES_PLAN_SQL),
    "ingest_sales_plan": (jobs.ingest_sales_plan, osql.INGEST_SALES_PLAN_SQL),
    "incremental_plan_ingest": (jobs.incremental_plan_ingest, osql.INCREMENTAL_PLAN_INGEST_SQL),
    "current_plan_snapshot": (jobs.current_plan_snapshot, osql.CURRENT_PLAN_SNAPSHOT_SQL),
    "apply_plan_edits": (jobs.apply_plan_edits, osql.APPLY_PLAN_EDITS_SQL),
    "plan_version_changes": (jobs.plan_version_changes, osql.PLAN_VERSION_CHANGES_SQL),
    "plan_revision_drift": (jobs.plan_revision_drift, osql.PLAN_REVISION_DRIFT_SQL),
    "stock_cover_alerts": (jobs.stock_cover_alerts, osql.STOCK_COVER_ALERTS_SQL),
    "load_summary": (jobs.load_summary, osql.LOAD_SUMMARY_SQL),
    "duplicate_plan_lines": (jobs.duplicate_plan_lines, osql.DUPLICATE_PLAN_LINES_SQL),
    "catalog_key_conflicts": (jobs.catalog_key_conflicts, osql.CATALOG_KEY_CONFLICTS_SQL),
    "catalog_latest_category": (jobs.catalog_latest_category, osql.CATALOG_LATEST_CATEGORY_SQL),
    "unmatched_plan_skus": (jobs.unmatched_plan_skus, osql.UNMATCHED_PLAN_SKUS_SQL),
    "edit_audit_by_editor": (jobs.edit_audit_by_editor, osql.EDIT_AUDIT_BY_EDITOR_SQL),
    "plan_coverage_gaps": (jobs.plan_coverage_gaps, osql.PLAN_COVERAGE_GAPS_SQL),
    "stock_out_days": (jobs.stock_out_days, osql.STOCK_OUT_DAYS_SQL),
    "cash_receipts_calendar": (jobs.cash_receipts_calendar, osql.CASH_RECEIPTS_CALENDAR_SQL),
    "daily_inventory_value": (jobs.daily_inventory_value, osql.DAILY_INVENTORY_VALUE_SQL),
    "year_end_week_collision": (jobs.year_end_week_collision, osql.YEAR_END_WEEK_COLLISION_SQL),
    "week_month_splits": (jobs.week_month_splits, osql.WEEK_MONTH_SPLITS_SQL),
    "ytd_margin_running": (jobs.ytd_margin_running, osql.YTD_MARGIN_RUNNING_SQL),
    "rolling_7day_revenue": (jobs.rolling_7day_revenue, osql.ROLLING_7DAY_REVENUE_SQL),
    "month_over_month_revenue": (jobs.month_over_month_revenue, osql.MONTH_OVER_MONTH_REVENUE_SQL),
    "abc_margin_classes": (jobs.abc_margin_classes, osql.ABC_MARGIN_CLASSES_SQL),
    "top_skus_by_margin": (jobs.top_skus_by_margin, osql.TOP_SKUS_BY_MARGIN_SQL),
    "heavy_hitter_skus": (jobs.heavy_hitter_skus, osql.HEAVY_HITTER_SKUS_SQL),
    "stream_monthly_totals": (jobs.stream_monthly_totals, osql.STREAM_MONTHLY_TOTALS_SQL),
    "stream_daily_plan_totals": (jobs.stream_daily_plan_totals, osql.STREAM_DAILY_PLAN_TOTALS_SQL),
    "stream_latest_cell_values": (jobs.stream_latest_cell_values, osql.STREAM_LATEST_CELL_VALUES_SQL),
    "stream_edit_counts_hourly": (jobs.stream_edit_counts_hourly, osql.STREAM_EDIT_COUNTS_HOURLY_SQL),
    "anomaly_days": (jobs.anomaly_days, osql.ANOMALY_DAYS_SQL),
    "report_rebuild": (jobs.report_rebuild, osql.REPORT_REBUILD_SQL),
    "sku_alias_groups": (jobs.sku_alias_groups, osql.SKU_ALIAS_GROUPS_SQL),
}

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, data_root, name, scale):
    job, sql = CASES[name]
    folder = f"{data_root}/{scale}"
    result = job(spark, folder)
    expected = duck(folder).execute(sql)
    names = [d[0] for d in expected.description]
    assert result.columns == names
    assert_same_rows(result.collect(), expected.fetchall())
