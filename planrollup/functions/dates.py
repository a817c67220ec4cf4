"""Calendar helpers: strict plan-date parsing, ISO weeks and UTC calendar keys.

Plan days are written ``DD.MM.YYYY`` and sometimes ``D.M.YYYY``.  Both reports
group by the parsed day, so a date that does not exist (``31.02.2025``) or is in
another format must stop the job rather than silently fall into the NULL group.
Timestamps of imports and edits are bucketed by their UTC calendar day or hour
through epoch arithmetic, which does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from planrollup.functions.reuse import reuse_for_names

#: Accepted shape of a plan day: one- or two-digit day and month, four-digit year.
PLAN_DATE_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
PLAN_DATE_PATTERN = "d.M.yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@reuse_for_names
def plan_date_or_null(c: Column | str) -> Column:
    """The plan day as a date, or NULL when the text is NULL or not a real D.M.YYYY date."""
    text = _col(c)
    return F.when(text.rlike(PLAN_DATE_SHAPE), F.try_to_date(text, PLAN_DATE_PATTERN))


@reuse_for_names
def plan_date(c: Column | str) -> Column:
    """The plan day as a date; NULL stays NULL and any other unreadable text fails the job."""
    text = _col(c)
    parsed = plan_date_or_null(text)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable plan date: '"), text, F.lit("'"))).cast("date"),
    ).otherwise(parsed)


@reuse_for_names
def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number, without the ISO year (29 Dec 2025 is week 1)."""
    return F.weekofyear(_col(d))


@reuse_for_names
def month_end(d: Column | str) -> Column:
    """Last day of the date's calendar month."""
    return F.last_day(_col(d))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * F.lit(3600))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")
