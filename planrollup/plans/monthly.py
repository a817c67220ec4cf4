"""The monthly plan-versus-actual report: one row per article and stored month.

Plan: pruned scan with the stored-period filter pushed down -> one projection
that cleans each measure once -> one ``groupBy(sku, month)`` whose partial
aggregation runs before the shuffle -> broadcast join of the size-checked
catalogue -> KPI projection -> global sort.

The report's published quirks are kept on purpose: margins are summed as
stored (a loss stays negative), "fact" ratios use the forecast, the run-rate
factor is the current month's elapsed share for every month, and the
"end of month" balances are those of the day before the reporting date, so
every other month gets NULL balances.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planrollup.functions.dates import plan_date
from planrollup.functions.numbers import comma_reading
from planrollup.functions.ratios import as_double
from planrollup.operators import kpis
from planrollup.operators.aggregates import (
    Agg,
    RunRateFactor,
    aggregate,
    finish_forecast_revenue,
    finish_mean,
    finish_weighted_cost,
    mean_parts,
    positive,
    weighted_cost_parts,
)
from planrollup.operators.joins import attach_category
from planrollup.operators.prepare import add_month_end, monthly_scope, read_together
from planrollup.schema import MONTHLY_SUMMARY_COLUMNS

KEYS = ["sku", "month"]


def read_measures(scoped: DataFrame, *extra: Column, balances_when: str) -> DataFrame:
    """Report lines with each measure read once, keeping ``extra`` columns.

    The fulfilment and marketplace balances are read only where the boolean
    column ``balances_when`` (one of ``extra``) holds, and the unit cost only
    where there is stock: exactly the cells the report consults.
    """
    read = scoped.select(
        "sku",
        "month",
        "margin_plan",
        "margin_forecast",
        "revenue_plan",
        "orders_fact",
        "revenue_fact",
        "sales_units",
        comma_reading("buyout_pct").alias("buyout"),
        comma_reading("ads_plan").alias("ads_plan"),
        comma_reading("ads_fact").alias("ads_fact"),
        comma_reading("stock").alias("stock"),
        comma_reading("stock_value").alias("stock_value"),
        *extra,
        "stock_ff",
        "stock_mp",
        "unit_cost",
    )
    return read.select(
        *[c for c in read.columns if c not in ("stock_ff", "stock_mp", "unit_cost")],
        F.when(F.col(balances_when), comma_reading("stock_ff")).alias("stock_ff"),
        F.when(F.col(balances_when), comma_reading("stock_mp")).alias("stock_mp"),
        F.when(F.col("stock") > 0, comma_reading("unit_cost")).alias("unit_cost"),
    )


def read_every_measure(scoped: DataFrame, *extra: Column) -> DataFrame:
    """Report lines with each measure of every day read, balances included, keeping ``extra`` columns."""
    texts = ["buyout_pct", "ads_plan", "ads_fact", "stock", "stock_value", "stock_ff", "stock_mp"]
    numbers = ["margin_plan", "margin_forecast", "revenue_plan", "orders_fact", "revenue_fact", "sales_units"]
    read = read_together(scoped.select("sku", "month", *numbers, *texts, "unit_cost", *extra), comma_reading, texts)
    unit_cost = F.when(F.col("stock") > 0, comma_reading("unit_cost"))
    return read.withColumn("unit_cost", unit_cost).withColumnRenamed("buyout_pct", "buyout")


def monthly_inputs(plan: DataFrame, year: int, as_of: dt.date) -> DataFrame:
    """Lines of the monthly report with each measure read once.

    Balances at the fulfilment centre and the marketplace are read only on the
    snapshot day, the day before ``as_of``.
    """
    snapshot_day = as_of - dt.timedelta(days=1)
    on_snapshot = F.coalesce(plan_date("date_text") == F.lit(snapshot_day), F.lit(False))
    return read_measures(
        monthly_scope(plan, year), on_snapshot.alias("on_snapshot"), balances_when="on_snapshot"
    )


@functools.cache
def monthly_aggs() -> tuple[Agg, ...]:
    """The report's aggregates; built once, since each costs JVM round trips."""
    snap = F.col("on_snapshot")
    return (
        Agg("margin_plan", F.sum("margin_plan")),
        Agg("margin_forecast", F.sum("margin_forecast")),
        Agg("revenue_plan", F.sum("revenue_plan")),
        Agg("revenue_fact", F.sum("revenue_fact")),
        Agg("sales", F.sum("sales_units")),
        Agg("revenue_forecast", F.sum(F.col("orders_fact") * F.col("buyout"))),
        Agg("ads_plan", F.sum("ads_plan")),
        Agg("ads_fact", F.sum("ads_fact")),
        *mean_parts("ostatok_avg_days", positive("stock")),
        *mean_parts("money_in_goods_avg_days", positive("stock_value")),
        *mean_parts("sales_avg_days", positive("sales_units")),
        *mean_parts("buyout", positive("buyout")),
        *weighted_cost_parts("stock", "unit_cost"),
        Agg("money_in_goods_end_month", F.sum(F.when(snap, F.col("stock_value")))),
        Agg("ostatok_ff", F.sum(F.when(snap, F.col("stock_ff")))),
        Agg("ostatok_wb_v_puti", F.sum(F.when(snap, F.col("stock_mp")))),
    )


def undated_measures() -> list[Column]:
    """The report's double measures, from exact monthly totals, that don't depend on the reporting date."""
    d = as_double
    return [
        d("margin_plan").alias("margin_plan"),
        d("margin_forecast").alias("margin_forecast"),
        d("revenue_plan").alias("revenue_plan"),
        finish_forecast_revenue(F.col("revenue_forecast")).alias("revenue_forecast"),
        d("revenue_fact").alias("revenue_fact"),
        d("sales").alias("sales"),
        d("ads_plan").alias("ads_plan"),
        d("ads_fact").alias("ads_fact"),
        finish_mean("ostatok_avg_days"),
        finish_mean("sales_avg_days"),
        finish_mean("money_in_goods_avg_days"),
        finish_weighted_cost().alias("sebes_1"),
        finish_mean("buyout"),
    ]


def balance_measures() -> list[Column]:
    """The report's balances of the day before the reporting date, from that day's exact totals."""
    d = as_double
    return [
        d(F.col("ostatok_ff") + F.col("ostatok_wb_v_puti")).alias("ostatok"),
        d("ostatok_wb_v_puti").alias("ostatok_wb_v_puti"),
        d("ostatok_ff").alias("ostatok_ff"),
        d("money_in_goods_end_month").alias("money_in_goods_end_month"),
    ]


def run_rates(factor: Callable[[Column], Column]) -> dict[str, Column]:
    """The run-rates of margin and revenue; ``factor`` maps a plan total to its run-rate."""
    return {"runrate": factor(F.col("margin_plan")), "runrate_2": factor(F.col("revenue_plan"))}


def finish_monthly(totals: DataFrame, factor: Callable[[Column], Column]) -> DataFrame:
    """Turn exact monthly totals into the report's double measures."""
    rates = [c.alias(name) for name, c in run_rates(factor).items()]
    return totals.select(*KEYS, *undated_measures(), *rates, *balance_measures())


def monthly_figures(plan: DataFrame, year: int, as_of: dt.date) -> DataFrame:
    """Aggregated measures per (sku, stored month), as doubles, before any ratio."""
    factor = RunRateFactor.through_yesterday(as_of)
    totals = aggregate(monthly_inputs(plan, year, as_of), KEYS, monthly_aggs())
    return finish_monthly(totals, factor.apply)


def monthly_report_columns(figures: DataFrame, year: int) -> DataFrame:
    """KPIs over monthly figures that already carry ``category``, in report order."""
    enriched = add_month_end(figures, year)
    return kpis.monthly_kpis(enriched).withColumn("sebes_2", F.lit(None).cast("double"))


def monthly_summary(plan: DataFrame, catalog: DataFrame, *, year: int, as_of: dt.date) -> DataFrame:
    """The 44-column monthly report, sorted by sku then month, NULLs last."""
    figures = attach_category(monthly_figures(plan, year, as_of), catalog)
    report = monthly_report_columns(figures, year)
    return report.select(*MONTHLY_SUMMARY_COLUMNS).orderBy(
        F.asc_nulls_last("sku"), F.asc_nulls_last("month")
    )


def monthly_kpi_report(
    plan: DataFrame, year: int, as_of: dt.date, step, columns: list[str]
) -> DataFrame:
    """One KPI family of the monthly report, without the catalogue."""
    return step(monthly_figures(plan, year, as_of)).select("sku", "month", *columns)


def monthly_totals(plan: DataFrame, year: int, as_of: dt.date) -> DataFrame:
    return monthly_figures(plan, year, as_of).select(
        "sku",
        "month",
        "margin_plan",
        "margin_forecast",
        "revenue_plan",
        "revenue_fact",
        "sales",
        "ads_plan",
        "ads_fact",
    )


def month_end_labels(plan: DataFrame, year: int) -> DataFrame:
    months = monthly_scope(plan, year).select("month").distinct()
    return add_month_end(months, year)


def filter_report_months(plan: DataFrame, year: int) -> DataFrame:
    return monthly_scope(plan, year).select("line_id", "sku", "year", "month")
