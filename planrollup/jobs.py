"""Runnable jobs: each reads the plan tables from a folder and returns its result.

Every job takes ``(spark, tables)`` where ``tables`` is a folder holding
``sales_plan.parquet``, ``catalog.parquet``, ``plan_loads.parquet`` and
``plan_edits.parquet``; the reporting period defaults to
:mod:`planrollup.config`.  Jobs return lazy DataFrames except where their
purpose is a side effect (publishing, ingesting, streaming), in which case they
perform it and return a DataFrame over what they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planrollup.config import REPORT_AS_OF, REPORT_YEAR
from planrollup.operators import (
    active,
    anomalies,
    articles,
    baskets,
    changes,
    clusters,
    coverage,
    drivers,
    forecast,
    graph,
    joins,
    kpis,
    quality,
    rankings,
    shifts,
    sketches,
    suggestions,
    trends,
    versions,
)
from planrollup.operators.prepare import (
    filter_year,
    monthly_scope,
    normalize_decimal_comma,
    normalize_digits_only,
)
from planrollup.plans import monthly, nightly, rebuild, weekly
from planrollup.plans.weekly_history import weekly_history_backfill as weekly_history
from planrollup.schema import MEASURES, PLAN_EDITS_SCHEMA, TEXT_MEASURES
from planrollup.sources import ingest
from planrollup.sources.publish import open_table, publish_report
from planrollup.session import checkpoint_root
from planrollup.streaming import jobs as streams
from planrollup.streaming import sessions
from planrollup.sources.tables import (
    load_catalog,
    load_catalog_full,
    load_plan_edits,
    load_plan_loads,
    load_sales_plan,
    table_path,
)


def sales_plan(spark: SparkSession, tables: str) -> DataFrame:
    return load_sales_plan(spark, table_path(tables, "sales_plan"))


def catalog(spark: SparkSession, tables: str) -> DataFrame:
    return load_catalog(spark, table_path(tables, "catalog"))


def catalog_full(spark: SparkSession, tables: str) -> DataFrame:
    return load_catalog_full(spark, table_path(tables, "catalog"))


def plan_loads(spark: SparkSession, tables: str) -> DataFrame:
    return load_plan_loads(spark, table_path(tables, "plan_loads"))


def plan_edits(spark: SparkSession, tables: str) -> DataFrame:
    return load_plan_edits(spark, table_path(tables, "plan_edits"))


# Reports ------------------------------------------------------------------------


def monthly_summary(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """The 44-column monthly plan-versus-actual report per article and stored month."""
    return monthly.monthly_summary(
        sales_plan(spark, tables), catalog(spark, tables), year=year, as_of=as_of
    )


def weekly_summary(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """The 41-column weekly report per ISO week and article, against the owning month's plan."""
    return weekly.weekly_summary(sales_plan(spark, tables), year=year, as_of=as_of)


# Monthly building blocks -------------------------------------------------------------


def load_catalog_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue rows as the reports use them: code and category, every row kept."""
    return catalog(spark, tables)


def filter_report_year(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Plan lines of the report year by the stored year column, repeats kept."""
    return filter_year(sales_plan(spark, tables), year).select(
        "line_id", "sku", "date_text", "year", "month"
    )


def filter_report_months(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Lines of the monthly report: stored year and a stored month from 1 to 12."""
    return monthly.filter_report_months(sales_plan(spark, tables), year)


def clean_decimal_comma(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Comma readings of the eleven text measures of every monthly-report line."""
    lines = monthly_scope(sales_plan(spark, tables), year).select("line_id", *TEXT_MEASURES)
    return normalize_decimal_comma(lines, TEXT_MEASURES)


def clean_digits_only(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Digit readings of all seventeen measures of every weekly-report line."""
    lines = filter_year(sales_plan(spark, tables), year).select("line_id", *MEASURES)
    return normalize_digits_only(lines, MEASURES)


def plan_calendar(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Parsed date, ISO week and calendar month of every weekly-report line."""
    return weekly.plan_calendar(sales_plan(spark, tables), year)


def month_end_labels(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Last calendar day of each stored month present in the monthly report."""
    return monthly.month_end_labels(sales_plan(spark, tables), year)


def _monthly(spark, tables, year, as_of):
    return monthly.monthly_figures(sales_plan(spark, tables), year, as_of)


def monthly_totals(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Plan, forecast and actual sums per article and stored month."""
    return monthly.monthly_totals(sales_plan(spark, tables), year, as_of)


def forecast_revenue_month(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Forecast revenue (order value x planned buyout rate) per article and stored month."""
    return _monthly(spark, tables, year, as_of).select("sku", "month", "revenue_forecast")


def positive_means(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Means of the positive daily stock, money in goods, units and buyout rate."""
    return _monthly(spark, tables, year, as_of).select(
        "sku", "month", "ostatok_avg_days", "money_in_goods_avg_days", "sales_avg_days", "buyout"
    )


def weighted_unit_cost_month(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Stock-weighted planned unit cost per article and stored month."""
    return _monthly(spark, tables, year, as_of).select("sku", "month", "sebes_1")


def snapshot_balances(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Balances of the day before the reporting date per article and stored month."""
    return _monthly(spark, tables, year, as_of).select(
        "sku", "month", "money_in_goods_end_month", "ostatok_ff", "ostatok_wb_v_puti"
    )


def monthly_run_rate(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Month-to-date run-rate of margin and revenue plan, one factor for every month."""
    return _monthly(spark, tables, year, as_of).select("sku", "month", "runrate", "runrate_2")


def attach_category(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Each (sku, stored month) group paired with every exactly matching catalogue row."""
    groups = monthly_scope(sales_plan(spark, tables), year).select("sku", "month").distinct()
    return joins.attach_category(groups, catalog(spark, tables)).select("sku", "month", "category")


def _monthly_kpi(step, columns):
    def job(
        spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
    ) -> DataFrame:
        return monthly.monthly_kpi_report(sales_plan(spark, tables), year, as_of, step, columns)

    return job


plan_attainment_month = _monthly_kpi(
    kpis.plan_attainment_month, ["percent_plan", "percent_fact", "percent_plan_2", "percent_fact_2"]
)
plan_attainment_month.__doc__ = "Run-rate and forecast as fractions of the month's plan."
pace_month = _monthly_kpi(kpis.pace_month, ["tempo", "tempo_2"])
pace_month.__doc__ = "Margin and revenue pace against the run-rate, margin pace inverted."
margin_rates_month = _monthly_kpi(
    kpis.margin_rates_month,
    ["margin_rate_plan", "margin_rate_forecast", "margin_before_drr_plan", "margin_before_drr_fact"],
)
margin_rates_month.__doc__ = "Margin over revenue, planned and forecast, after and before ads."
ad_spend_share_month = _monthly_kpi(kpis.ad_spend_share_month, ["drr_plan", "drr_fact"])
ad_spend_share_month.__doc__ = "Ad spend as a share of planned and forecast revenue."
revenue_roi_month = _monthly_kpi(
    kpis.revenue_roi_month, ["roi_plan", "roi_fact", "roi_before_drr_plan", "roi_before_drr_fact"]
)
revenue_roi_month.__doc__ = "Margin over forecast revenue, plus stock cover for the variants."
stock_cover_month = _monthly_kpi(
    kpis.stock_cover_month,
    [
        "ostatok_avg_days",
        "ostatok",
        "ostatok_wb_v_puti",
        "ostatok_ff",
        "turnover_avg_days",
        "turnover",
        "turnover_mp",
    ],
)
stock_cover_month.__doc__ = "Average and snapshot stock over units sold."
inventory_return_month = _monthly_kpi(
    kpis.inventory_return_month,
    ["money_in_goods_avg_days", "money_in_goods_end_month", "gm_roi", "gm_roi_year"],
)
inventory_return_month.__doc__ = "GMROI: forecast margin over average money in goods."
average_check_month = _monthly_kpi(
    kpis.average_check_month, ["revenue_forecast", "sales", "avg_check"]
)
average_check_month.__doc__ = "Forecast revenue per unit sold."


# Weekly building blocks ----------------------------------------------------------------


def _weekly(spark, tables, year, as_of):
    return weekly.weekly_figures(sales_plan(spark, tables), year, as_of)


def weekly_totals(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Thirteen digit-read sums per ISO week and article."""
    return _weekly(spark, tables, year, as_of).select("week", "sku", *weekly.WEEKLY_SUMS)


def forecast_revenue_week(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Forecast revenue per ISO week and article from digit readings."""
    return _weekly(spark, tables, year, as_of).select("week", "sku", "revenue_forecast")


def nonzero_means(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Means of the non-zero stock, money in goods, units and buyout rate per week."""
    return _weekly(spark, tables, year, as_of).select(
        "week", "sku", "ostatok_avg_days", "money_in_goods_avg_days", "sales_avg_days", "buyout_pct"
    )


def weighted_unit_cost_week(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Stock-weighted unit cost per ISO week and article."""
    return _weekly(spark, tables, year, as_of).select("week", "sku", "sebes_1")


def month_end_receipts(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Planned bank receipts per week, counted on last days of months only."""
    return _weekly(spark, tables, year, as_of).select("week", "sku", "prihod_rs_plan")


def week_owning_month(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """The lowest calendar month among each (week, sku) group's dates."""
    return _weekly(spark, tables, year, as_of).select("week", "sku", "month")


def weekly_run_rate(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Revenue-plan run-rate by how the owning month relates to the reporting month."""
    return _weekly(spark, tables, year, as_of).select("week", "sku", "runrate_2")


def month_plan_totals(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Digit-read margin and revenue plan per article and calendar month of the date."""
    return weekly.month_plan_totals(sales_plan(spark, tables), year).select(
        "sku", "month", "margin_plan_month", "revenue_plan_month"
    )


def attach_month_plan(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Each (week, sku) group with the whole plan of its owning month."""
    joined = weekly.weekly_with_month_plan(sales_plan(spark, tables), year, as_of)
    return joined.select(
        "week",
        "sku",
        F.when(F.col("sku").isNotNull(), F.col("month")).alias("month"),
        "margin_plan_month",
        "revenue_plan_month",
    )


def plan_attainment_week(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Weekly run-rates and results over the owning month's whole plan."""
    joined = weekly.weekly_with_month_plan(sales_plan(spark, tables), year, as_of)
    return kpis.plan_attainment_week(joined).select(
        "week", "sku", "percent_plan", "percent_fact", "percent_plan_2", "percent_fact_2"
    )


def _weekly_kpi(step, columns):
    def job(
        spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
    ) -> DataFrame:
        return weekly.weekly_kpi_report(sales_plan(spark, tables), year, as_of, step, columns)

    return job


pace_week = _weekly_kpi(kpis.pace_week, ["tempo", "tempo_2"])
pace_week.__doc__ = "Actual margin over the sheet's run-rate; forecast revenue over the revenue run-rate."
margin_rates_week = _weekly_kpi(
    kpis.margin_rates_week,
    ["margin_rate_plan", "margin_rate_fact", "margin_before_drr_plan", "margin_before_drr_fact"],
)
margin_rates_week.__doc__ = "Weekly margin over revenue, planned and actual, after and before ads."
ad_spend_share_week = _weekly_kpi(kpis.ad_spend_share_week, ["drr_plan_pct", "drr_fact_pct"])
ad_spend_share_week.__doc__ = "Weekly ad spend over planned and actual revenue."
stock_cover_week = _weekly_kpi(
    kpis.stock_cover_week,
    [
        "ostatok_avg_days",
        "ostatok",
        "ostatok_wb_v_puti",
        "ostatok_ff",
        "sales",
        "turnover_avg_days",
        "turnover",
        "turnover_mp",
    ],
)
stock_cover_week.__doc__ = "Weekly stock summed over days and its cover in units sold."
inventory_return_week = _weekly_kpi(
    kpis.inventory_return_week, ["money_in_goods", "money_in_goods_avg_days", "roi", "roi_year"]
)
inventory_return_week.__doc__ = "Weekly forecast margin over average money in goods, and x12."


def average_check_week(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Weekly forecast revenue per unit sold."""
    figures = kpis.average_check_week(_weekly(spark, tables, year, as_of))
    return figures.select(
        "week",
        "sku",
        "revenue_forecast",
        figures["revenue_forecast"].alias("revenue_cum_total"),
        "sales",
        "avg_check",
    )


# Data quality -----------------------------------------------------------------------------


def validate_sales_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Plan lines the reports cannot read or that contradict themselves, with the first rule broken.

    The failing lines are written to a quarantine table, replaced on every run.
    """
    target = f"plan_quality.failing_lines_{_tag(tables)}"
    publish_report(quality.validate_sales_plan(sales_plan(spark, tables)), target)
    return spark.table(target)


def duplicate_plan_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line keys (sku, barcode, day) that occur more than once."""
    return quality.duplicate_plan_lines(sales_plan(spark, tables))


def catalog_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue codes listed more than once, with the categories they carry."""
    return quality.catalog_key_conflicts(catalog(spark, tables))


def catalog_latest_category(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalogue code resolved to its most recently updated row."""
    return quality.catalog_latest_category(catalog_full(spark, tables))


def unmatched_plan_skus(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Plan codes without an exact catalogue row, and whether a folded spelling would match."""
    return quality.unmatched_plan_skus(sales_plan(spark, tables), catalog(spark, tables), year)


def catalog_code_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest catalogue codes for article codes that match no catalogue row."""
    return suggestions.catalog_code_suggestions(sales_plan(spark, tables), plan_edits(spark, tables), catalog(spark, tables))


def article_master(spark: SparkSession, tables: str) -> DataFrame:
    """One row per article of plan and catalogue, all its spellings merged."""
    return articles.article_master(sales_plan(spark, tables), catalog_full(spark, tables))


def clean_article_days(spark: SparkSession, tables: str) -> DataFrame:
    """Write the clean daily table that analyses start from, replacing the previous one, and return it."""
    target = f"plan_clean.article_days_{_tag(tables)}"
    publish_report(articles.clean_article_days(sales_plan(spark, tables), plan_edits(spark, tables)), target)
    return spark.table(target)


def fields_edited_together(spark: SparkSession, tables: str) -> DataFrame:
    """Which plan fields planners tend to correct together for an article."""
    return baskets.fields_edited_together(plan_edits(spark, tables))


def edit_audit_by_editor(spark: SparkSession, tables: str) -> DataFrame:
    """Manual edits per planner and month: count, cleared cells, orphans, distinct fields."""
    return quality.edit_audit_by_editor(plan_edits(spark, tables), sales_plan(spark, tables))


# Versions, imports and edits ----------------------------------------------------------------


def _tag(tables: str) -> str:
    """A short stable tag naming the tables written for one source folder."""
    return hashlib.sha1(tables.rstrip("/").encode()).hexdigest()[:10]


def current_plan_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Write the current plan table (latest version of every line key) and list its keys."""
    target = f"plan_current.sales_plan_{_tag(tables)}"
    publish_report(versions.current_plan_lines(sales_plan(spark, tables)), target)
    return spark.table(target).select("sku", "barcode", "date_text", "line_id", "loaded_at", "versions")


def apply_plan_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the newest manual cell edits into the current plan table, in place; returns the applied cells.

    The table is the one current_plan_snapshot writes.  It is first brought up to
    date with the lines and versions imported since, or written where it is
    missing.  Edits to lines missing from it are skipped, never inserted.
    """
    target = f"plan_current.sales_plan_{_tag(tables)}"
    checkpoint_root(spark)
    current = versions.current_plan_lines(sales_plan(spark, tables))
    if spark.catalog.tableExists(target):
        current = versions.renewed_plan_lines(spark.table(target), current)
    current = current.checkpoint(eager=True)
    applied = versions.apply_plan_edits(plan_edits(spark, tables), current).checkpoint(eager=True)
    publish_report(versions.merge_edits_into_plan(current, applied).checkpoint(eager=True), target)
    return applied


def plan_version_changes(spark: SparkSession, tables: str) -> DataFrame:
    """How corrected plan lines changed between their first and last import."""
    return versions.plan_version_changes(sales_plan(spark, tables))


def plan_revision_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How far each article's monthly margin and revenue plan moved across imports."""
    return versions.plan_revision_drift(sales_plan(spark, tables))


def edit_value_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What every edited plan cell held before and after the edit."""
    return changes.edit_value_changes(plan_edits(spark, tables), sales_plan(spark, tables))


def report_restatement(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """The monthly totals restated from current, edited lines, and what makes the difference."""
    return changes.report_restatement(sales_plan(spark, tables), plan_edits(spark, tables), year)


def nightly_totals_refresh(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Monthly totals per article after each night's imports, kept current from the changes alone."""
    return nightly.nightly_totals_refresh(spark, sales_plan(spark, tables), f"plan_nightly.totals_{_tag(tables)}", year)


def load_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per import: lines delivered, repeats, late lines and the range of plan days."""
    return versions.load_summary(plan_loads(spark, tables), sales_plan(spark, tables))


def ingest_sales_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the plan files with the declared schema; write clean and quarantine tables."""
    tag = _tag(tables)
    return ingest.ingest_sales_plan(
        spark,
        table_path(tables, "sales_plan"),
        f"plan_ingest.sales_plan_clean_{tag}",
        f"plan_ingest.sales_plan_quarantine_{tag}",
    )


def incremental_plan_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Append each import's lines once, in import order, resuming after a stop."""
    tag = _tag(tables)
    return ingest.incremental_plan_ingest(
        spark,
        sales_plan(spark, tables),
        plan_loads(spark, tables),
        f"plan_ingest.sales_plan_lines_{tag}",
        f"plan_ingest.sales_plan_progress_{tag}",
    )


# Calendar, trends, rankings, sketches --------------------------------------------------------


def plan_coverage_gaps(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Days without plan lines inside each article's planned span, per month."""
    return coverage.plan_coverage_gaps(sales_plan(spark, tables), year)


def stock_out_days(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Plan days with zero total stock per article and calendar month."""
    return coverage.stock_out_days(sales_plan(spark, tables), year)


def stock_cover_alerts(spark: SparkSession, tables: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Articles whose stock covers fewer than 14 days of recent sales, with planned receipts."""
    return coverage.stock_cover_alerts(sales_plan(spark, tables), as_of)


def stock_runout_dates(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """The day on which each article's stock runs out if it sells as forecast."""
    return coverage.stock_runout_dates(sales_plan(spark, tables), year, as_of)


def cash_receipts_calendar(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Planned bank receipts on each month-end day."""
    return coverage.cash_receipts_calendar(sales_plan(spark, tables), year)


def daily_inventory_value(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Planned money in goods and units in stock per plan day."""
    return coverage.daily_inventory_value(sales_plan(spark, tables), year)


def year_end_week_collision(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Articles whose week 1 mixes late-December and early-January days."""
    return coverage.year_end_week_collision(sales_plan(spark, tables), year)


def week_month_splits(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Week-article groups spanning two calendar months."""
    return coverage.week_month_splits(sales_plan(spark, tables), year)


def ytd_margin_running(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Daily forecast margin per article with its running year-to-date total."""
    return trends.ytd_margin_running(sales_plan(spark, tables), year)


def rolling_7day_revenue(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Actual revenue per article over the seven days ending on each plan day."""
    return trends.rolling_7day_revenue(sales_plan(spark, tables), year)


def month_over_month_revenue(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Actual revenue per article and month next to the previous month's."""
    return trends.month_over_month_revenue(sales_plan(spark, tables), year)


def abc_margin_classes(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """ABC classes of articles by cumulative share of positive forecast margin."""
    return rankings.abc_margin_classes(sales_plan(spark, tables), year)


def top_skus_by_margin(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """The ten articles with the highest forecast margin in each category."""
    return rankings.top_skus_by_margin(sales_plan(spark, tables), catalog(spark, tables), year)


def approx_distinct_skus(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Estimated distinct articles per stored month."""
    return sketches.approx_distinct_skus(sales_plan(spark, tables), year)


def approx_revenue_quantiles(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Estimated median and 90th percentile of line revenue per stored month."""
    return sketches.approx_revenue_quantiles(sales_plan(spark, tables), year)


def active_articles_by_range(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """How many different articles sold between any two days of the year, from stored daily summaries."""
    target = f"plan_activity.days_{_tag(tables)}"
    publish_report(active.daily_activity(sales_plan(spark, tables), year), target)
    return active.active_articles_by_range(spark, spark.table(target), dt.date(year, 1, 1), dt.date(year, 12, 31))


def heavy_hitter_skus(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Articles holding more than one percent of the year's plan lines."""
    return sketches.heavy_hitter_skus(sales_plan(spark, tables), year)


def sku_alias_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Article-code spellings grouped by shared barcodes, through chains of any length."""
    return graph.sku_alias_groups(sales_plan(spark, tables), plan_edits(spark, tables))


# Report-level jobs -----------------------------------------------------------------------------


def report_rebuild(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Rebuild and publish both reports; one manifest row per published table."""
    return rebuild.report_rebuild(
        spark, sales_plan(spark, tables), catalog(spark, tables), year=year, as_of=as_of
    )


def report_history_backfill(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """The monthly report as published on every day of the year."""
    return rebuild.report_history_backfill(sales_plan(spark, tables), catalog(spark, tables), year=year)


def weekly_history_backfill(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """The weekly report as published on every day of the year, from the lines imported by then."""
    return weekly_history(sales_plan(spark, tables), year=year)


def category_monthly_rollup(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Monthly figures rolled up to catalogue category, with planned ad share."""
    return rebuild.category_monthly_rollup(sales_plan(spark, tables), catalog(spark, tables), year)


def weekly_monthly_reconciliation(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Weekly revenue plan against the month totals per article; fails on a mismatch."""
    return rebuild.weekly_monthly_reconciliation(sales_plan(spark, tables), year)


def buyout_rate_accuracy(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """The planned buyout rate next to the one reached in roubles, per article and month."""
    return drivers.buyout_rate_accuracy(sales_plan(spark, tables), year)


def margin_gap_drivers(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Why forecast margin misses the plan: revenue, margin rate or advertising."""
    return drivers.margin_gap_drivers(sales_plan(spark, tables), year)


def ad_spend_response(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """How much revenue rises with each further rouble of advertising, per category."""
    latest = quality.catalog_latest_category(catalog_full(spark, tables))
    return drivers.ad_spend_response(sales_plan(spark, tables), latest, year)


# Streams -------------------------------------------------------------------------------------------


def _stream(spark, tables, name, file_glob, build):
    schema, keys, partition_by = streams.STREAMS[name]
    tag = _tag(tables)
    table = f"plan_streams.{name}_{tag}"
    checkpoint = streams.progress_folder(spark, table)
    updates = build(streams.read_landing(spark, f"{tables}/{file_glob}", schema))
    streams.run_to_completion(updates, table, keys, checkpoint, partition_by)
    return spark.table(table).select(*updates.columns)


def stream_monthly_totals(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Per-article monthly plan totals kept current while plan imports stream in."""
    return _stream(
        spark, tables, "monthly_totals", "sales_plan*.parquet",
        lambda s: streams.monthly_totals_updates(s, year),
    )


def stream_daily_plan_totals(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Plan and actual revenue per plan day kept current while plan imports stream in."""
    return _stream(
        spark, tables, "daily_plan_totals", "sales_plan*.parquet",
        lambda s: streams.daily_plan_totals_updates(s, year),
    )


def stream_latest_cell_values(spark: SparkSession, tables: str) -> DataFrame:
    """The newest edited value of every plan cell, from the streamed edit log."""
    return _stream(
        spark, tables, "latest_cell_values", "plan_edits*.parquet", streams.latest_cell_values_updates
    )


def stream_edit_counts_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct manual edits per planner and UTC hour, from the streamed edit log."""
    return _stream(
        spark, tables, "edit_counts_hourly", "plan_edits*.parquet", streams.edit_counts_hourly_updates
    )


def stream_edit_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each planner's working sessions, from the streamed edit log."""
    table = f"plan_streams.edit_sessions_{_tag(tables)}"
    edits = streams.read_landing(spark, f"{tables}/plan_edits*.parquet", PLAN_EDITS_SCHEMA)
    open_table(spark, table, sessions.SESSION_LOG, "batch")
    streams.process_available(
        sessions.distinct_edits(edits), sessions.keep_sessions(table), table, streams.progress_folder(spark, table)
    )
    return sessions.current_sessions(spark.table(table))


# Forecasts, clusters and anomalies ---------------------------------------------------


def _forecast_spans(year: int) -> dict[str, dt.date]:
    """Learn from January to October, forecast November and December."""
    return {
        "train_from": dt.date(year, 1, 1),
        "train_to": dt.date(year, 10, 31),
        "horizon_from": dt.date(year, 11, 1),
        "horizon_to": dt.date(year, 12, 31),
    }


def units_forecast(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Daily units per article for November and December, learnt from January to October."""
    return forecast.units_forecast(sales_plan(spark, tables), year, **_forecast_spans(year))


def forecast_accuracy_by_category(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Error and bias of the units forecast per catalogue category and month."""
    series = forecast.stored_series(sales_plan(spark, tables), year)
    latest = quality.catalog_latest_category(catalog_full(spark, tables))
    return forecast.accuracy_by_category(forecast.forecast_series(series, **_forecast_spans(year)), latest)


def sku_demand_clusters(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Articles clustered by the monthly shape of their units and forecast margin."""
    latest = quality.catalog_latest_category(catalog_full(spark, tables))
    return clusters.sku_demand_clusters(sales_plan(spark, tables), latest, year)


def demand_level_shifts(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """When each article's daily sales moved to a lasting new level, and by how much."""
    return shifts.demand_level_shifts(sales_plan(spark, tables), year)


def anomaly_days(spark: SparkSession, tables: str, year: int = REPORT_YEAR) -> DataFrame:
    """Article-days whose plan or actual totals stray far from the article's usual day."""
    return anomalies.anomaly_days(sales_plan(spark, tables), year)
