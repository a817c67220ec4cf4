"""Daily unit forecasts: recovery of a known seasonal series and the yardstick on real tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from planrollup.operators import forecast
from planrollup.sources.tables import load_sales_plan, table_path
from tests.plan_rows import plan_frame

YEAR = 2025
WINDOW = (dt.date(2025, 1, 1), dt.date(2025, 10, 31), dt.date(2025, 11, 1), dt.date(2025, 12, 31))
WEEKDAY_FACTOR = [1.3, 0.9, 0.9, 0.95, 1.0, 1.0, 1.2]


def _truth(level: float, day: dt.date) -> float:
    season = 1.0 + 0.3 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365.25)
    return level * season * WEEKDAY_FACTOR[day.isoweekday() % 7]


def _line(sku, day: dt.date, units, year=YEAR):
    text = f"{day.day}.{day.month}.{day.year}" if isinstance(day, dt.date) else day
    month = day.month if isinstance(day, dt.date) else 1
    return (sku, text, year, month, *[None] * 5, units, *[None] * 11)


def _days(first: dt.date, last: dt.date):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


@pytest.fixture(scope="module")
def seasonal_plan(spark):
    rows = []
    for sku, level in (("S1", 40.0), ("S2", 400.0)):
        for day in _days(dt.date(2025, 1, 1), dt.date(2025, 12, 31)):
            units = round(_truth(level, day))
            # the units of S2 arrive split over two lines of the same day
            if sku == "S2":
                rows += [_line(sku, day, units // 2), _line(sku, day, units - units // 2)]
            else:
                rows.append(_line(sku, day, units))
    rows += [
        _line("NEW", dt.date(2025, 11, 5), 7),  # no training days: forecast 0
        _line(None, dt.date(2025, 11, 5), 99),  # no article: not a series
        _line("S1", "2025-11-06", 99),  # not D.M.YYYY: not part of the series
        _line("S1", dt.date(2025, 11, 7), 999, year=2024),  # other stored year
        _line("S1", dt.date(2025, 11, 8), None),  # NULL units count as 0 on that day
    ]
    return plan_frame(spark, rows)


def test_recovers_a_seasonal_series(seasonal_plan):
    got = forecast.units_forecast(seasonal_plan, YEAR, *WINDOW).collect()
    by_key = {(r.sku, r.date): r.predicted_units for r in got}
    assert len(by_key) == len(got) == 2 * 61 + 1
    assert by_key[("NEW", dt.date(2025, 11, 5))] == 0.0
    for (sku, day), predicted in by_key.items():
        if sku == "NEW":
            continue
        truth = _truth(40.0 if sku == "S1" else 400.0, day)
        assert predicted == pytest.approx(truth, rel=0.06), (sku, day)


def test_beats_the_recent_mean_on_a_seasonal_series(seasonal_plan):
    series = forecast.daily_units(seasonal_plan, YEAR)
    model = forecast.wape(forecast.units_forecast(seasonal_plan, YEAR, *WINDOW), series).first()[0]
    naive = forecast.wape(forecast.recent_mean_forecast(seasonal_plan, YEAR, *WINDOW), series).first()[0]
    assert model < naive / 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_not_worse_than_the_recent_mean_on_the_tables(spark, data_root, scale):
    plan = load_sales_plan(spark, table_path(f"{data_root}/{scale}", "sales_plan"))
    series = forecast.daily_units(plan, YEAR)
    predicted = forecast.units_forecast(plan, YEAR, *WINDOW)
    horizon = series.where(F.col("date").between(WINDOW[2], WINDOW[3]))
    assert predicted.count() == horizon.count() == predicted.select("sku", "date").distinct().count()
    model = forecast.wape(predicted, series).first()[0]
    naive = forecast.wape(forecast.recent_mean_forecast(plan, YEAR, *WINDOW), series).first()[0]
    assert model <= naive


def test_odd_tables_give_one_row_per_series_key(spark, data_root):
    plan = load_sales_plan(spark, table_path(f"{data_root}/odd", "sales_plan"))
    predicted = forecast.units_forecast(plan, YEAR, *WINDOW)
    horizon = forecast.daily_units(plan, YEAR).where(F.col("date").between(WINDOW[2], WINDOW[3]))
    assert predicted.count() == horizon.count() == predicted.select("sku", "date").distinct().count()
    assert predicted.where(F.col("predicted_units").isNull() | (F.col("predicted_units") < 0)).count() == 0
