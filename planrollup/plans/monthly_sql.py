"""Reference queries (DuckDB SQL) for the monthly report and its building blocks.

Each constant states what one monthly job returns for the default reporting
period, over views named ``sales_plan`` and ``catalog``; tests compare the
Spark jobs with them.
"""

from __future__ import annotations

import datetime as dt

from planrollup.config import REPORT_AS_OF, REPORT_YEAR
from planrollup.plans.sql_parts import (
    comma,
    date_lit,
    dbl,
    mean,
    plan_date,
    ratio,
    through_yesterday,
)
from planrollup.schema import TEXT_MEASURES


def monthly_figures_cte(year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF) -> str:
    """CTEs ending in ``figures``: one row per (sku, stored month) with every measure."""
    num, den = through_yesterday(as_of)
    snap = date_lit(as_of - dt.timedelta(days=1))
    return f"""
lines AS (
  SELECT sku, month, margin_plan, margin_forecast, revenue_plan, orders_fact, revenue_fact, sales_units,
         {comma('buyout_pct')} AS buyout, {comma('ads_plan')} AS ads_plan, {comma('ads_fact')} AS ads_fact,
         {comma('stock')} AS stock, {comma('stock_value')} AS stock_value,
         COALESCE({plan_date('date_text')} = {snap}, false) AS on_snapshot,
         stock_ff AS stock_ff_text, stock_mp AS stock_mp_text, unit_cost AS unit_cost_text
  FROM sales_plan WHERE year = {year} AND month BETWEEN 1 AND 12
),
readings AS (
  SELECT *,
         CASE WHEN on_snapshot THEN {comma('stock_ff_text')} END AS stock_ff,
         CASE WHEN on_snapshot THEN {comma('stock_mp_text')} END AS stock_mp,
         CASE WHEN stock > 0 THEN {comma('unit_cost_text')} END AS unit_cost
  FROM lines
),
totals AS (
  SELECT sku, month,
         sum(margin_plan) AS mp, sum(margin_forecast) AS mf, sum(revenue_plan) AS rp,
         sum(revenue_fact) AS rf, sum(sales_units) AS u,
         sum(CAST(orders_fact AS DECIMAL(30,2)) * buyout) AS f100,
         sum(ads_plan) AS ap, sum(ads_fact) AS af,
         sum(CASE WHEN stock > 0 THEN stock END) AS stock_pos, count(CASE WHEN stock > 0 THEN 1 END) AS stock_n,
         sum(CASE WHEN stock_value > 0 THEN stock_value END) AS sv_pos, count(CASE WHEN stock_value > 0 THEN 1 END) AS sv_n,
         sum(CASE WHEN sales_units > 0 THEN sales_units END) AS u_pos, count(CASE WHEN sales_units > 0 THEN 1 END) AS u_n,
         sum(CASE WHEN buyout > 0 THEN buyout END) AS b_pos, count(CASE WHEN buyout > 0 THEN 1 END) AS b_n,
         sum(CASE WHEN stock > 0 THEN CAST(unit_cost AS DECIMAL(30,6)) * stock END) AS cost_x_stock,
         sum(CASE WHEN on_snapshot THEN stock_value END) AS sv_snap,
         sum(CASE WHEN on_snapshot THEN stock_ff END) AS ff_snap,
         sum(CASE WHEN on_snapshot THEN stock_mp END) AS mp_snap
  FROM readings GROUP BY sku, month
),
figures AS (
  SELECT sku, month,
         {dbl('mp')} AS margin_plan, {dbl('mf')} AS margin_forecast,
         {dbl('mp')} * {num} / {den} AS runrate,
         {dbl('rp')} AS revenue_plan, {dbl('rp')} * {num} / {den} AS runrate_2,
         {dbl('f100')} / 100.0 AS revenue_forecast, {dbl('rf')} AS revenue_fact, {dbl('u')} AS sales,
         {dbl('ap')} AS ads_plan, {dbl('af')} AS ads_fact,
         {mean('stock_pos', 'stock_n')} AS ostatok_avg_days,
         {dbl('ff_snap + mp_snap')} AS ostatok, {dbl('mp_snap')} AS ostatok_wb_v_puti, {dbl('ff_snap')} AS ostatok_ff,
         {mean('u_pos', 'u_n')} AS sales_avg_days,
         {mean('sv_pos', 'sv_n')} AS money_in_goods_avg_days,
         {dbl('sv_snap')} AS money_in_goods_end_month,
         CASE WHEN {dbl('stock_pos')} > 0 THEN {dbl('cost_x_stock')} / {dbl('stock_pos')} ELSE 0.0 END AS sebes_1,
         {mean('b_pos', 'b_n')} AS buyout
  FROM totals
)"""


FIGURES = monthly_figures_cte()


def _select(cols: str) -> str:
    return f"WITH {FIGURES}\nSELECT sku, month, {cols} FROM figures"


MONTHLY_TOTALS_SQL = _select(
    "margin_plan, margin_forecast, revenue_plan, revenue_fact, sales, ads_plan, ads_fact"
)
FORECAST_REVENUE_MONTH_SQL = _select("revenue_forecast")
POSITIVE_MEANS_SQL = _select("ostatok_avg_days, money_in_goods_avg_days, sales_avg_days, buyout")
WEIGHTED_UNIT_COST_MONTH_SQL = _select("sebes_1")
SNAPSHOT_BALANCES_SQL = _select("money_in_goods_end_month, ostatok_ff, ostatok_wb_v_puti")
MONTHLY_RUN_RATE_SQL = _select("runrate, runrate_2")

PLAN_ATTAINMENT_MONTH_SQL = _select(
    f"{ratio('runrate', 'margin_plan')} AS percent_plan, "
    f"{ratio('margin_forecast', 'margin_plan')} AS percent_fact, "
    f"{ratio('runrate_2', 'revenue_plan')} AS percent_plan_2, "
    f"{ratio('revenue_forecast', 'revenue_plan')} AS percent_fact_2"
)
PACE_MONTH_SQL = _select(
    f"{ratio('runrate', 'margin_forecast')} AS tempo, {ratio('revenue_forecast', 'runrate_2')} AS tempo_2"
)
MARGIN_RATES_MONTH_SQL = _select(
    f"{ratio('margin_plan', 'revenue_plan')} AS margin_rate_plan, "
    f"{ratio('margin_forecast', 'revenue_forecast')} AS margin_rate_forecast, "
    f"{ratio('margin_plan', 'revenue_plan')} + {ratio('ads_plan', 'revenue_plan')} AS margin_before_drr_plan, "
    f"{ratio('margin_forecast', 'revenue_forecast')} + {ratio('ads_fact', 'revenue_forecast')} AS margin_before_drr_fact"
)
AD_SPEND_SHARE_MONTH_SQL = _select(
    f"{ratio('ads_plan', 'revenue_plan')} AS drr_plan, {ratio('ads_fact', 'revenue_forecast')} AS drr_fact"
)
REVENUE_ROI_MONTH_SQL = _select(
    f"{ratio('margin_plan', 'revenue_forecast')} AS roi_plan, "
    f"{ratio('margin_forecast', 'revenue_forecast')} AS roi_fact, "
    f"{ratio('margin_plan', 'revenue_forecast')} + {ratio('ostatok_avg_days', 'sales')} AS roi_before_drr_plan, "
    f"{ratio('margin_forecast', 'revenue_forecast')} + {ratio('ostatok_avg_days', 'sales')} AS roi_before_drr_fact"
)
STOCK_COVER_MONTH_SQL = _select(
    "ostatok_avg_days, ostatok, ostatok_wb_v_puti, ostatok_ff, "
    f"{ratio('ostatok_avg_days', 'sales')} AS turnover_avg_days, "
    f"{ratio('ostatok_wb_v_puti', 'sales')} AS turnover, "
    f"{ratio('ostatok', 'sales')} AS turnover_mp"
)
INVENTORY_RETURN_MONTH_SQL = _select(
    "money_in_goods_avg_days, money_in_goods_end_month, "
    f"{ratio('margin_forecast', 'money_in_goods_avg_days')} AS gm_roi, "
    f"{ratio('margin_forecast', 'money_in_goods_avg_days')} * 12.0 AS gm_roi_year"
)
AVERAGE_CHECK_MONTH_SQL = _select(
    f"revenue_forecast, sales, {ratio('revenue_forecast', 'sales')} AS avg_check"
)

MONTHLY_SUMMARY_SQL = f"""WITH {FIGURES}
SELECT f.sku, f.month,
       last_day(make_date({REPORT_YEAR}, f.month, 1)) AS end_of_month, c.category,
       margin_plan, margin_forecast, runrate,
       {ratio('runrate', 'margin_plan')} AS percent_plan,
       {ratio('margin_forecast', 'margin_plan')} AS percent_fact,
       {ratio('runrate', 'margin_forecast')} AS tempo,
       {ratio('margin_plan', 'revenue_plan')} AS margin_rate_plan,
       {ratio('margin_forecast', 'revenue_forecast')} AS margin_rate_forecast,
       {ratio('margin_plan', 'revenue_forecast')} AS roi_plan,
       {ratio('margin_forecast', 'revenue_forecast')} AS roi_fact,
       {ratio('margin_plan', 'revenue_plan')} + {ratio('ads_plan', 'revenue_plan')} AS margin_before_drr_plan,
       {ratio('margin_forecast', 'revenue_forecast')} + {ratio('ads_fact', 'revenue_forecast')} AS margin_before_drr_fact,
       {ratio('margin_plan', 'revenue_forecast')} + {ratio('ostatok_avg_days', 'sales')} AS roi_before_drr_plan,
       {ratio('margin_forecast', 'revenue_forecast')} + {ratio('ostatok_avg_days', 'sales')} AS roi_before_drr_fact,
       {ratio('ads_plan', 'revenue_plan')} AS drr_plan,
       {ratio('ads_fact', 'revenue_forecast')} AS drr_fact,
       {ratio('ostatok_avg_days', 'sales')} AS turnover_avg_days,
       {ratio('ostatok_wb_v_puti', 'sales')} AS turnover,
       {ratio('ostatok', 'sales')} AS turnover_mp,
       ostatok_avg_days, ostatok, ostatok_wb_v_puti, ostatok_ff, sales_avg_days, sales,
       money_in_goods_avg_days, money_in_goods_end_month,
       {ratio('margin_forecast', 'money_in_goods_avg_days')} * 12.0 AS gm_roi_year,
       {ratio('margin_forecast', 'money_in_goods_avg_days')} AS gm_roi,
       {ratio('revenue_forecast', 'sales')} AS avg_check,
       sebes_1, buyout, CAST(NULL AS DOUBLE) AS sebes_2,
       revenue_plan, runrate_2, revenue_forecast, revenue_fact,
       {ratio('runrate_2', 'revenue_plan')} AS percent_plan_2,
       {ratio('revenue_forecast', 'revenue_plan')} AS percent_fact_2,
       {ratio('revenue_forecast', 'runrate_2')} AS tempo_2
FROM figures f LEFT JOIN catalog c ON c.sku = f.sku
ORDER BY f.sku NULLS LAST, f.month NULLS LAST"""

ATTACH_CATEGORY_SQL = f"""
SELECT g.sku, g.month, c.category
FROM (SELECT DISTINCT sku, month FROM sales_plan WHERE year = {REPORT_YEAR} AND month BETWEEN 1 AND 12) g
LEFT JOIN catalog c ON c.sku = g.sku"""

MONTH_END_LABELS_SQL = f"""
SELECT month, last_day(make_date({REPORT_YEAR}, month, 1)) AS end_of_month
FROM (SELECT DISTINCT month FROM sales_plan WHERE year = {REPORT_YEAR} AND month BETWEEN 1 AND 12)"""

FILTER_REPORT_MONTHS_SQL = f"""
SELECT line_id, sku, year, month FROM sales_plan WHERE year = {REPORT_YEAR} AND month BETWEEN 1 AND 12"""

FILTER_REPORT_YEAR_SQL = f"""
SELECT line_id, sku, date_text, year, month FROM sales_plan WHERE year = {REPORT_YEAR}"""

CLEAN_DECIMAL_COMMA_SQL = (
    "SELECT line_id, "
    + ", ".join(f"{comma(c)} AS {c}" for c in TEXT_MEASURES)
    + f" FROM sales_plan WHERE year = {REPORT_YEAR} AND month BETWEEN 1 AND 12"
)

LOAD_CATALOG_SQL = "SELECT sku, category FROM catalog"
