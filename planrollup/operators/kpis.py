"""KPI derivations over aggregated report figures: projections with no shuffle.

The two reports give the same names to different formulas, so each grain has
its own table of ratios.  In the monthly report the "fact" ratios are measured
against *forecast* margin and revenue and the margin pace is run-rate over
result; in the weekly report margin and advertising ratios use actuals and the
attainment ratios are measured against the owning month's whole plan.  These
choices are the reports' published semantics and are kept as they are.

Each KPI family is a mapping of output names to Column expressions over the
aggregated figures only, never over another KPI, so a report adds all families
in one projection; each family also runs alone as a ``DataFrame`` step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planrollup.functions.ratios import ratio

Family = Callable[[], dict[str, Column]]


def guarded_ratios(df: DataFrame, spec: dict[str, tuple[str, str]]) -> DataFrame:
    """Add ``name = ratio(numerator, denominator)`` for each entry of ``spec``."""
    return df.withColumns(_ratios(spec))


def _ratios(spec: dict[str, tuple[str, str]]) -> dict[str, Column]:
    return {name: ratio(n, d) for name, (n, d) in spec.items()}


def _step(family: Family) -> Callable[[DataFrame], DataFrame]:
    def step(df: DataFrame) -> DataFrame:
        return df.withColumns(family())

    step.__doc__ = family.__doc__
    return step


def _all(families: tuple[Family, ...], wanted: Callable[[str], bool] = bool) -> Callable[[DataFrame], DataFrame]:
    def add(df: DataFrame) -> DataFrame:
        columns: dict[str, Column] = {}
        for family in families:
            columns.update({name: c for name, c in family().items() if wanted(name)})
        return df.withColumns(columns)

    return add


# Month grain ------------------------------------------------------------------


def _plan_attainment_month() -> dict[str, Column]:
    """Run-rates and forecast results as fractions of the month's plan."""
    return _ratios(
        {
            "percent_plan": ("runrate", "margin_plan"),
            "percent_fact": ("margin_forecast", "margin_plan"),
            "percent_plan_2": ("runrate_2", "revenue_plan"),
            "percent_fact_2": ("revenue_forecast", "revenue_plan"),
        }
    )


def _pace_month() -> dict[str, Column]:
    """``tempo`` is run-rate over result, ``tempo_2`` result over run-rate, as published."""
    return _ratios(
        {"tempo": ("runrate", "margin_forecast"), "tempo_2": ("revenue_forecast", "runrate_2")}
    )


def _ad_spend_share_month() -> dict[str, Column]:
    """Ad spend over planned revenue, and actual ad spend over *forecast* revenue."""
    return _ratios(
        {"drr_plan": ("ads_plan", "revenue_plan"), "drr_fact": ("ads_fact", "revenue_forecast")}
    )


def _margin_rates_month() -> dict[str, Column]:
    """Margin over revenue, planned and forecast, after and before advertising."""
    return {
        "margin_rate_plan": ratio("margin_plan", "revenue_plan"),
        "margin_rate_forecast": ratio("margin_forecast", "revenue_forecast"),
        "margin_before_drr_plan": ratio("margin_plan", "revenue_plan")
        + ratio("ads_plan", "revenue_plan"),
        "margin_before_drr_fact": ratio("margin_forecast", "revenue_forecast")
        + ratio("ads_fact", "revenue_forecast"),
    }


def _stock_cover_month() -> dict[str, Column]:
    """Stock over the month's units; the snapshot total is fulfilment plus marketplace."""
    return {
        "turnover_avg_days": ratio("ostatok_avg_days", "sales"),
        "turnover": ratio("ostatok_wb_v_puti", "sales"),
        "turnover_mp": ratio("ostatok", "sales"),
    }


def _revenue_roi_month() -> dict[str, Column]:
    """Margin over forecast revenue; the "before DRR" variants add stock cover, as published."""
    cover = ratio("ostatok_avg_days", "sales")
    return {
        "roi_plan": ratio("margin_plan", "revenue_forecast"),
        "roi_fact": ratio("margin_forecast", "revenue_forecast"),
        "roi_before_drr_plan": ratio("margin_plan", "revenue_forecast") + cover,
        "roi_before_drr_fact": ratio("margin_forecast", "revenue_forecast") + cover,
    }


def _inventory_return_month() -> dict[str, Column]:
    """GMROI: forecast margin over average money in goods, and that times 12."""
    gm = ratio("margin_forecast", "money_in_goods_avg_days")
    return {"gm_roi": gm, "gm_roi_year": gm * F.lit(12.0)}


def _average_check_month() -> dict[str, Column]:
    """Forecast revenue per unit sold."""
    return {"avg_check": ratio("revenue_forecast", "sales")}


plan_attainment_month = _step(_plan_attainment_month)
pace_month = _step(_pace_month)
ad_spend_share_month = _step(_ad_spend_share_month)
margin_rates_month = _step(_margin_rates_month)
stock_cover_month = _step(_stock_cover_month)
revenue_roi_month = _step(_revenue_roi_month)
inventory_return_month = _step(_inventory_return_month)
average_check_month = _step(_average_check_month)

_MONTH = (
    _plan_attainment_month,
    _pace_month,
    _margin_rates_month,
    _revenue_roi_month,
    _ad_spend_share_month,
    _stock_cover_month,
    _inventory_return_month,
    _average_check_month,
)
#: KPIs over a run-rate or a snapshot balance, which change with the reporting date.
_DATED_MONTH = {"percent_plan", "percent_plan_2", "tempo", "tempo_2", "turnover", "turnover_mp"}

#: Every KPI of the monthly report, added in one projection.
monthly_kpis = _all(_MONTH)
#: Those that depend on the reporting date, and those that don't.
dated_kpis_month = _all(_MONTH, _DATED_MONTH.__contains__)
undated_kpis_month = _all(_MONTH, lambda name: name not in _DATED_MONTH)


# Week grain -------------------------------------------------------------------


def _plan_attainment_week() -> dict[str, Column]:
    """Run-rates and results over the owning month's whole plan (MP, RP)."""
    return _ratios(
        {
            "percent_plan": ("runrate", "margin_plan_month"),
            "percent_fact": ("margin_cum_total", "margin_plan_month"),
            "percent_plan_2": ("runrate_2", "revenue_plan_month"),
            "percent_fact_2": ("revenue_forecast", "revenue_plan_month"),
        }
    )


def _pace_week() -> dict[str, Column]:
    """Actual margin over the sheet's run-rate, and forecast revenue over the revenue run-rate."""
    return _ratios(
        {"tempo": ("margin_cum_total", "runrate"), "tempo_2": ("revenue_forecast", "runrate_2")}
    )


def _margin_rates_week() -> dict[str, Column]:
    """Margin over revenue, planned and actual, after and before advertising."""
    return {
        "margin_rate_plan": ratio("margin_plan", "revenue_plan"),
        "margin_rate_fact": ratio("margin_cum_total", "revenue_fact"),
        "margin_before_drr_plan": ratio("margin_plan", "revenue_plan")
        + ratio("ads_plan", "revenue_plan"),
        "margin_before_drr_fact": ratio("margin_cum_total", "revenue_fact")
        + ratio("ads_fact", "revenue_fact"),
    }


def _ad_spend_share_week() -> dict[str, Column]:
    """Advertising spend over planned and actual revenue."""
    return _ratios(
        {"drr_plan_pct": ("ads_plan", "revenue_plan"), "drr_fact_pct": ("ads_fact", "revenue_fact")}
    )


def _stock_cover_week() -> dict[str, Column]:
    """Weekly stock, summed over days, over units sold."""
    return {
        "turnover_avg_days": ratio("ostatok_avg_days", "sales"),
        "turnover": ratio("ostatok_wb_v_puti", "sales"),
        "turnover_mp": ratio("ostatok_ff_plus_mp", "sales"),
    }


def _inventory_return_week() -> dict[str, Column]:
    """Forecast margin over average money in goods, and that times 12 (not 52), as published."""
    roi = ratio("margin_forecast", "money_in_goods_avg_days")
    return {"roi": roi, "roi_year": roi * F.lit(12.0)}


def _average_check_week() -> dict[str, Column]:
    """Forecast revenue per unit sold."""
    return {"avg_check": ratio("revenue_forecast", "sales")}


plan_attainment_week = _step(_plan_attainment_week)
pace_week = _step(_pace_week)
margin_rates_week = _step(_margin_rates_week)
ad_spend_share_week = _step(_ad_spend_share_week)
stock_cover_week = _step(_stock_cover_week)
inventory_return_week = _step(_inventory_return_week)
average_check_week = _step(_average_check_week)

_WEEK = (
    _plan_attainment_week,
    _pace_week,
    _margin_rates_week,
    _ad_spend_share_week,
    _stock_cover_week,
    _inventory_return_week,
    _average_check_week,
)

#: KPIs over the revenue run-rate, which changes with the reporting date.
_DATED_WEEK = {"percent_plan_2", "tempo_2"}

#: Every KPI of the weekly report, added in one projection.
weekly_kpis = _all(_WEEK)
#: Those that depend on the reporting date, and those that don't.
dated_kpis_week = _all(_WEEK, _DATED_WEEK.__contains__)
undated_kpis_week = _all(_WEEK, lambda name: name not in _DATED_WEEK)
