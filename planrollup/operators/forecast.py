"""Forecasting daily unit sales per article from the plan's own history.

The model is a seasonal level model:

    predicted units(sku, day) = level(sku) x season(day)

``season`` is one curve shared by all articles: an annual cosine/sine pair in
the day of the year plus a factor per weekday, learnt by least squares on each
training day's units divided by its article's mean training units.  Because
the annual term is periodic, a curve learnt on January to October carries on
into November and December.  ``level`` is the median of an article's
deseasonalised units over its last training days; a median rather than a mean
keeps single promotion spikes from lifting a whole forecast horizon.

Everything runs on daily totals (one row per article and day), so a window or
group never holds more rows than an article has calendar days.  The curve is
fitted with Spark ML's normal-equation solver, whose distributed pass reduces
the training rows to a matrix of the size of the feature vector.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planrollup.functions.dates import plan_date_or_null
from planrollup.operators.joins import broadcast_if_small
from planrollup.session import checkpoint_root

#: Number of most recent training days with rows whose median sets an article's level.
LEVEL_DAYS = 56
#: Smallest season factor a day is divided by when deseasonalising.
MIN_SEASON = 0.05

_SEASON_FEATURES = ["_cos", "_sin", "_mon", "_tue", "_wed", "_thu", "_fri", "_sat"]


def daily_units(plan: DataFrame, year: int) -> DataFrame:
    """Units sold per (sku, day) over lines of stored year ``year`` with a readable D.M.YYYY day.

    NULL units count as 0; lines without an article or a readable day are not
    part of any series.
    """
    lines = plan.where((F.col("year") == F.lit(year)) & F.col("sku").isNotNull()).select(
        "sku", plan_date_or_null("date_text").alias("date"), "sales_units"
    )
    return (
        lines.where(F.col("date").isNotNull())
        .groupBy("sku", "date")
        .agg(F.sum(F.coalesce("sales_units", F.lit(0))).cast("double").alias("units"))
    )


def _with_season_features(df: DataFrame) -> DataFrame:
    angle = F.dayofyear("date") * F.lit(2 * math.pi / 365.25)
    weekday = F.dayofweek("date")
    features = {"_cos": F.cos(angle), "_sin": F.sin(angle)}
    for number, name in enumerate(["_mon", "_tue", "_wed", "_thu", "_fri", "_sat"], start=2):
        features[name] = (weekday == F.lit(number)).cast("double")
    with_columns = df.withColumns(features)
    return VectorAssembler(inputCols=_SEASON_FEATURES, outputCol="_season_x").transform(with_columns)


def fit_season(train: DataFrame) -> LinearRegressionModel:
    """Least-squares season curve over training days of articles that sold anything.

    The target is a day's units relative to its article's mean training units,
    so every article weighs by its number of days, not by its volume.
    """
    mean = train.groupBy("sku").agg(F.avg("units").alias("_mean"))
    ratios = (
        train.join(mean, "sku")
        .where(F.col("_mean") > 0)
        .select("date", (F.col("units") / F.col("_mean")).alias("_ratio"))
    )
    regression = LinearRegression(
        featuresCol="_season_x", labelCol="_ratio", predictionCol="_season", solver="normal"
    )
    return regression.fit(_with_season_features(ratios))


def _season(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    """``df`` with ``_season``, the fitted curve on its ``date``, floored at 0."""
    predicted = model.transform(_with_season_features(df))
    return predicted.withColumn("_season", F.greatest(F.col("_season"), F.lit(0.0))).drop(
        "_season_x", *_SEASON_FEATURES
    )


def article_levels(train: DataFrame, model: LinearRegressionModel, days: int = LEVEL_DAYS) -> DataFrame:
    """Median deseasonalised units of each article over its last ``days`` training days."""
    recent = Window.partitionBy("sku").orderBy(F.col("date").desc())
    seasonal = _season(model, train)
    last = seasonal.withColumn("_recency", F.row_number().over(recent)).where(
        F.col("_recency") <= days
    )
    deseasonalised = F.col("units") / F.greatest(F.col("_season"), F.lit(MIN_SEASON))
    return last.groupBy("sku").agg(F.median(deseasonalised).alias("_level"))


def _between(first: dt.date, last: dt.date) -> Column:
    return F.col("date").between(F.lit(first), F.lit(last))


def units_forecast(
    plan: DataFrame,
    year: int,
    train_from: dt.date,
    train_to: dt.date,
    horizon_from: dt.date,
    horizon_to: dt.date,
) -> DataFrame:
    """Predicted units for every (sku, day) of the series inside the horizon.

    Only days from ``train_from`` to ``train_to`` are learnt from; an article
    without training days is forecast 0.
    """
    series = stored_series(plan, year)
    return forecast_series(series, train_from, train_to, horizon_from, horizon_to).drop("units")


def stored_series(plan: DataFrame, year: int) -> DataFrame:
    """The daily units, computed once and kept in the shared checkpoint folder, since a forecast reads them thrice."""
    checkpoint_root(plan.sparkSession)
    return daily_units(plan, year).checkpoint(eager=True)


def forecast_series(
    series: DataFrame, train_from: dt.date, train_to: dt.date, horizon_from: dt.date, horizon_to: dt.date
) -> DataFrame:
    """``(sku, date, predicted_units, units)`` of every day of the series inside the horizon."""
    train = series.where(_between(train_from, train_to))
    model = fit_season(train)
    levels = article_levels(train, model)
    horizon = series.where(_between(horizon_from, horizon_to))
    return _season(model, horizon.join(levels, "sku", "left")).select(
        "sku",
        "date",
        (F.coalesce(F.col("_level"), F.lit(0.0)) * F.col("_season")).alias("predicted_units"),
        "units",
    )


def accuracy_by_category(forecast: DataFrame, latest_category: DataFrame) -> DataFrame:
    """How far a forecast of ``forecast_series`` was off, per catalogue category and calendar month.

    ``wape`` is the absolute error per unit sold and ``bias`` the signed one,
    positive where too much was forecast; both are NULL where nothing was sold.
    Articles without a catalogue row form the NULL category.
    """
    known = broadcast_if_small(latest_category.where(F.col("sku").isNotNull()).select("sku", "category"))
    error = F.col("predicted_units") - F.col("units")
    months = forecast.groupBy("sku", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("article_days"),
        F.sum("units").alias("actual_units"),
        F.sum("predicted_units").alias("predicted_units"),
        F.sum(F.abs(error)).alias("absolute_error"),
        F.sum(F.abs("units")).alias("_moved"),
    )
    sums = ["article_days", "actual_units", "predicted_units", "absolute_error", "_moved"]
    groups = months.join(known, "sku", "left").groupBy("category", "month").agg(*[F.sum(c).alias(c) for c in sums])
    moved = F.nullif(F.col("_moved"), F.lit(0.0))
    return groups.select(
        "category",
        "month",
        "article_days",
        F.col("actual_units").cast("bigint").alias("actual_units"),
        "predicted_units",
        "absolute_error",
        F.try_divide("absolute_error", moved).alias("wape"),
        F.try_divide(F.col("predicted_units") - F.col("actual_units"), moved).alias("bias"),
    )


def recent_mean_forecast(
    plan: DataFrame,
    year: int,
    train_from: dt.date,
    train_to: dt.date,
    horizon_from: dt.date,
    horizon_to: dt.date,
    days: int = 28,
) -> DataFrame:
    """The naive forecast: each article's mean units over its last ``days`` training days.

    It is the yardstick the seasonal model is held to.
    """
    series = daily_units(plan, year)
    recent = Window.partitionBy("sku").orderBy(F.col("date").desc())
    levels = (
        series.where(_between(train_from, train_to))
        .withColumn("_recency", F.row_number().over(recent))
        .where(F.col("_recency") <= days)
        .groupBy("sku")
        .agg(F.avg("units").alias("_level"))
    )
    horizon = series.where(_between(horizon_from, horizon_to)).select("sku", "date")
    return horizon.join(levels, "sku", "left").select(
        "sku", "date", F.coalesce(F.col("_level"), F.lit(0.0)).alias("predicted_units")
    )


def wape(forecast: DataFrame, series: DataFrame) -> DataFrame:
    """Weighted absolute percentage error of ``forecast`` against ``series`` (one row)."""
    joined = forecast.join(series, ["sku", "date"])
    return joined.agg(
        (
            F.sum(F.abs(F.col("predicted_units") - F.col("units"))) / F.sum(F.abs(F.col("units")))
        ).alias("wape")
    )
