"""Reference queries (DuckDB SQL) for the weekly report and its building blocks.

Each constant states what one weekly job returns for the default reporting
period over a view named ``sales_plan``; tests compare the Spark jobs with them.
"""

from __future__ import annotations

import datetime as dt

from planrollup.config import REPORT_AS_OF, REPORT_YEAR
from planrollup.plans.sql_parts import dbl, digit, digit_num, mean, plan_date, ratio, through_today
from planrollup.schema import MEASURES, NUMERIC_MEASURES


def _reading(c: str) -> str:
    return digit_num(c) if c in NUMERIC_MEASURES else digit(c)


def weekly_lines_cte(year: int = REPORT_YEAR) -> str:
    readings = ", ".join(f"{_reading(c)} AS {c}" for c in MEASURES)
    return f"""
dated AS (
  SELECT *, {plan_date('date_text')} AS d FROM sales_plan WHERE year = {year}
),
prepared AS (
  SELECT sku, d AS date, weekofyear(d) AS week, month(d) AS month, {readings} FROM dated
)"""


def weekly_figures_cte(year: int = REPORT_YEAR, as_of: dt.date = REPORT_AS_OF) -> str:
    """CTEs ending in ``wk`` (per week and sku) and ``mplan`` (per sku and month)."""
    num, den = through_today(as_of)
    m = as_of.month
    return f"""{weekly_lines_cte(year)},
wt AS (
  SELECT week, sku,
         sum(margin_plan) AS margin_plan, sum(margin_forecast) AS margin_forecast,
         sum(runrate_src) AS runrate, sum(margin_fact) AS margin_cum_total,
         sum(revenue_plan) AS revenue_plan, sum(revenue_fact) AS revenue_fact,
         sum(ads_plan) AS ads_plan, sum(ads_fact) AS ads_fact,
         sum(stock) AS ostatok, sum(stock_ff) AS ostatok_ff, sum(stock_mp) AS ostatok_wb_v_puti,
         sum(sales_units) AS sales, sum(stock_value) AS money_in_goods,
         sum(CAST(orders_fact AS DECIMAL(30,6)) * buyout_pct) AS f100,
         sum(NULLIF(stock, 0)) AS st_nz, count(NULLIF(stock, 0)) AS st_n,
         sum(NULLIF(sales_units, 0)) AS u_nz, count(NULLIF(sales_units, 0)) AS u_n,
         sum(NULLIF(stock_value, 0)) AS sv_nz, count(NULLIF(stock_value, 0)) AS sv_n,
         sum(NULLIF(buyout_pct, 0)) AS b_nz, count(NULLIF(buyout_pct, 0)) AS b_n,
         sum(CAST(unit_cost AS DECIMAL(30,6)) * NULLIF(stock, 0)) AS cost_x_stock,
         sum(CASE WHEN date = last_day(date) THEN cash_in_plan END) AS receipts,
         min(month) AS owning_month
  FROM prepared GROUP BY week, sku
),
wk AS (
  SELECT week, sku, owning_month AS month,
         {dbl('margin_plan')} AS margin_plan, {dbl('margin_forecast')} AS margin_forecast,
         {dbl('runrate')} AS runrate, {dbl('margin_cum_total')} AS margin_cum_total,
         {dbl('revenue_plan')} AS revenue_plan, {dbl('revenue_fact')} AS revenue_fact,
         {dbl('ads_plan')} AS ads_plan, {dbl('ads_fact')} AS ads_fact,
         {dbl('ostatok')} AS ostatok, {dbl('ostatok_ff')} AS ostatok_ff,
         {dbl('ostatok_wb_v_puti')} AS ostatok_wb_v_puti, {dbl('ostatok_ff + ostatok_wb_v_puti')} AS ff_plus_mp,
         {dbl('sales')} AS sales, {dbl('money_in_goods')} AS money_in_goods,
         {dbl('f100')} / 100.0 AS revenue_forecast,
         {mean('st_nz', 'st_n')} AS ostatok_avg_days,
         {mean('u_nz', 'u_n')} AS sales_avg_days,
         {mean('sv_nz', 'sv_n')} AS money_in_goods_avg_days,
         {mean('b_nz', 'b_n')} AS buyout_pct,
         CASE WHEN {dbl('st_nz')} > 0 THEN {dbl('cost_x_stock')} / {dbl('st_nz')} ELSE 0.0 END AS sebes_1,
         CASE WHEN owning_month < {m} THEN {dbl('revenue_plan')}
              WHEN owning_month = {m} THEN {dbl('revenue_plan')} * {num} / {den}
              ELSE 0.0 END AS runrate_2,
         {dbl('receipts')} AS prihod_rs_plan
  FROM wt
),
mplan AS (
  SELECT sku, month, {dbl('sum(margin_plan)')} AS margin_plan_month,
         {dbl('sum(revenue_plan)')} AS revenue_plan_month
  FROM prepared GROUP BY sku, month
),
wm AS (
  SELECT wk.*, mplan.margin_plan_month, mplan.revenue_plan_month
  FROM wk LEFT JOIN mplan ON wk.sku = mplan.sku AND wk.month = mplan.month
)"""


FIGURES = weekly_figures_cte()


def _select(cols: str, source: str = "wk") -> str:
    return f"WITH {FIGURES}\nSELECT week, sku, {cols} FROM {source}"


WEEKLY_TOTALS_SQL = _select(
    "margin_plan, margin_forecast, runrate, margin_cum_total, revenue_plan, revenue_fact, "
    "ads_plan, ads_fact, ostatok, ostatok_ff, ostatok_wb_v_puti, sales, money_in_goods"
)
FORECAST_REVENUE_WEEK_SQL = _select("revenue_forecast")
NONZERO_MEANS_SQL = _select("ostatok_avg_days, money_in_goods_avg_days, sales_avg_days, buyout_pct")
WEIGHTED_UNIT_COST_WEEK_SQL = _select("sebes_1")
MONTH_END_RECEIPTS_SQL = _select("prihod_rs_plan")
WEEK_OWNING_MONTH_SQL = _select("month")
WEEKLY_RUN_RATE_SQL = _select("runrate_2")
ATTACH_MONTH_PLAN_SQL = _select(
    "CASE WHEN sku IS NOT NULL THEN month END AS month, margin_plan_month, revenue_plan_month", "wm"
)
PLAN_ATTAINMENT_WEEK_SQL = _select(
    f"{ratio('runrate', 'margin_plan_month')} AS percent_plan, "
    f"{ratio('margin_cum_total', 'margin_plan_month')} AS percent_fact, "
    f"{ratio('runrate_2', 'revenue_plan_month')} AS percent_plan_2, "
    f"{ratio('revenue_forecast', 'revenue_plan_month')} AS percent_fact_2",
    "wm",
)
PACE_WEEK_SQL = _select(
    f"{ratio('margin_cum_total', 'runrate')} AS tempo, {ratio('revenue_forecast', 'runrate_2')} AS tempo_2"
)
MARGIN_RATES_WEEK_SQL = _select(
    f"{ratio('margin_plan', 'revenue_plan')} AS margin_rate_plan, "
    f"{ratio('margin_cum_total', 'revenue_fact')} AS margin_rate_fact, "
    f"{ratio('margin_plan', 'revenue_plan')} + {ratio('ads_plan', 'revenue_plan')} AS margin_before_drr_plan, "
    f"{ratio('margin_cum_total', 'revenue_fact')} + {ratio('ads_fact', 'revenue_fact')} AS margin_before_drr_fact"
)
AD_SPEND_SHARE_WEEK_SQL = _select(
    f"{ratio('ads_plan', 'revenue_plan')} AS drr_plan_pct, {ratio('ads_fact', 'revenue_fact')} AS drr_fact_pct"
)
STOCK_COVER_WEEK_SQL = _select(
    "ostatok_avg_days, ostatok, ostatok_wb_v_puti, ostatok_ff, sales, "
    f"{ratio('ostatok_avg_days', 'sales')} AS turnover_avg_days, "
    f"{ratio('ostatok_wb_v_puti', 'sales')} AS turnover, {ratio('ff_plus_mp', 'sales')} AS turnover_mp"
)
INVENTORY_RETURN_WEEK_SQL = _select(
    "money_in_goods, money_in_goods_avg_days, "
    f"{ratio('margin_forecast', 'money_in_goods_avg_days')} AS roi, "
    f"{ratio('margin_forecast', 'money_in_goods_avg_days')} * 12.0 AS roi_year"
)
AVERAGE_CHECK_WEEK_SQL = _select(
    f"revenue_forecast, revenue_forecast AS revenue_cum_total, sales, {ratio('revenue_forecast', 'sales')} AS avg_check"
)

MONTH_PLAN_TOTALS_SQL = f"WITH {FIGURES}\nSELECT sku, month, margin_plan_month, revenue_plan_month FROM mplan"

PLAN_CALENDAR_SQL = f"""
SELECT line_id, d AS date, weekofyear(d) AS week, month(d) AS month
FROM (SELECT line_id, {plan_date('date_text')} AS d FROM sales_plan WHERE year = {REPORT_YEAR})"""

CLEAN_DIGITS_ONLY_SQL = (
    "SELECT line_id, "
    + ", ".join(f"{_reading(c)} AS {c}" for c in MEASURES)
    + f" FROM sales_plan WHERE year = {REPORT_YEAR}"
)

WEEKLY_SUMMARY_SQL = f"""WITH {FIGURES}
SELECT {REPORT_YEAR} AS year, week, sku, margin_plan, margin_forecast, runrate, margin_cum_total,
       {ratio('runrate', 'margin_plan_month')} AS percent_plan,
       {ratio('margin_cum_total', 'margin_plan_month')} AS percent_fact,
       {ratio('margin_cum_total', 'runrate')} AS tempo,
       {ratio('margin_plan', 'revenue_plan')} AS margin_rate_plan,
       {ratio('margin_cum_total', 'revenue_fact')} AS margin_rate_fact,
       {ratio('margin_plan', 'revenue_plan')} + {ratio('ads_plan', 'revenue_plan')} AS margin_before_drr_plan,
       {ratio('margin_cum_total', 'revenue_fact')} + {ratio('ads_fact', 'revenue_fact')} AS margin_before_drr_fact,
       {ratio('ads_plan', 'revenue_plan')} AS drr_plan_pct,
       {ratio('ads_fact', 'revenue_fact')} AS drr_fact_pct,
       {ratio('ostatok_avg_days', 'sales')} AS turnover_avg_days,
       {ratio('ostatok_wb_v_puti', 'sales')} AS turnover,
       {ratio('ff_plus_mp', 'sales')} AS turnover_mp,
       ostatok_avg_days, ostatok, ostatok_wb_v_puti, ostatok_ff, sales_avg_days, sales,
       money_in_goods_avg_days, money_in_goods,
       {ratio('margin_forecast', 'money_in_goods_avg_days')} * 12.0 AS roi_year,
       {ratio('margin_forecast', 'money_in_goods_avg_days')} AS roi,
       {ratio('revenue_forecast', 'sales')} AS avg_check,
       sebes_1, buyout_pct, revenue_plan, revenue_forecast, runrate_2,
       revenue_forecast AS revenue_cum_total, revenue_fact,
       {ratio('runrate_2', 'revenue_plan_month')} AS percent_plan_2,
       {ratio('revenue_forecast', 'revenue_plan_month')} AS percent_fact_2,
       {ratio('revenue_forecast', 'runrate_2')} AS tempo_2,
       prihod_rs_plan
FROM wm ORDER BY week NULLS LAST, sku NULLS LAST"""
