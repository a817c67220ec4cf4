"""Lasting changes in the level of each article's daily sales."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from planrollup.operators.forecast import daily_units

#: Days that a level must last.
LEAST_DAYS = 7
#: Price of one more segment, in units of the day-to-day variance times log(days).
PENALTY = 3.0

SHIFTS = "sku string, segment int, first_day date, last_day date, days bigint, mean_units double, shift double"


def cheapest_cuts(units: np.ndarray, penalty: float, least: int = LEAST_DAYS) -> list[int]:
    """Where to begin each segment so that squared errors and penalties add up to the least possible.

    Ties go to fewer segments, then to the earlier first differing cut.  The
    series is worked off from its end, so the best way on from every day is known.
    """
    n = len(units)
    if n < 2 * least:
        return [0]
    # exact for whole units, so that equal levels cost exactly nothing
    total = np.concatenate([[0.0], np.cumsum(units)])
    square = np.concatenate([[0.0], np.cumsum(units * units)])
    best = np.full(n + 1, np.inf)
    segments = np.zeros(n + 1, dtype=np.int64)
    following = np.zeros(n + 1, dtype=np.int64)
    best[n] = 0.0
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        days = ends - i
        error = ((square[ends] - square[i]) * days - (total[ends] - total[i]) ** 2) / days
        cost = error + penalty + best[ends]
        equal = np.flatnonzero(cost <= cost.min() * (1 + 1e-12))
        chosen = equal[np.argmin(segments[ends[equal]])]
        best[i], following[i], segments[i] = cost[chosen], ends[chosen], segments[ends[chosen]] + 1
    cuts = [0]
    while following[cuts[-1]] < n:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date")
    units = series["units"].to_numpy(dtype=np.float64)
    n = len(units)
    variance = np.square(np.diff(units)).sum() / (2 * (n - 1)) if n > 1 else 0.0
    cuts = cheapest_cuts(units, PENALTY * variance * np.log(n))
    parts = list(zip(cuts, [*cuts[1:], n]))
    means = [units[a:b].sum() / (b - a) for a, b in parts]
    dates: list[dt.date] = series["date"].tolist()
    return pd.DataFrame(
        {
            "sku": series["sku"].iloc[0],
            "segment": range(1, len(parts) + 1),
            "first_day": [dates[a] for a, _ in parts],
            "last_day": [dates[b - 1] for _, b in parts],
            "days": [b - a for a, b in parts],
            "mean_units": means,
            "shift": [None, *np.diff(means)],
        }
    )


def demand_level_shifts(plan: DataFrame, year: int) -> DataFrame:
    """Segments of steady daily sales per article, and how far each lies from the one before.

    A segment has at least LEAST_DAYS dates; dates without lines are skipped.
    Plan lines are summed to one row per article and day first, so a task never
    holds more of an article than its calendar days.
    """
    return daily_units(plan, year).groupBy("sku").applyInPandas(_segments, SHIFTS)
