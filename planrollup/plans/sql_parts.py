"""DuckDB SQL snippets that restate the readers, for the reference queries.

Each job may come with a reference query, written in DuckDB SQL over views
named like the tables, that states independently what the job returns.  The
snippets here spell out the cleaners and guarded ratios once, so that every
reference query reads text measures the same way.  DuckDB narrows decimal
products to the wider operand's width, so products widen an operand first.
"""

from __future__ import annotations

import calendar
import datetime as dt

DEC = "DECIMAL(18,6)"


def comma(c: str) -> str:
    """Comma reading of ``c``: decimal comma, digits and dots kept, trailing dots dropped."""
    cleaned = (
        f"regexp_replace(regexp_replace(replace(CAST({c} AS VARCHAR), ',', '.'), "
        f"'[^0-9.]', '', 'g'), '\\.+$', '')"
    )
    return f"COALESCE(CAST(NULLIF({cleaned}, '') AS {DEC}), 0)"


def digit(c: str) -> str:
    """Digit reading of text ``c``: only digits and dots kept."""
    return f"COALESCE(CAST(NULLIF(regexp_replace(CAST({c} AS VARCHAR), '[^0-9.]', '', 'g'), '') AS {DEC}), 0)"


def digit_num(c: str) -> str:
    """Digit reading of numeric ``c``: its absolute value, NULL as 0."""
    return f"COALESCE(CAST(abs({c}) AS {DEC}), 0)"


def plan_date(c: str) -> str:
    """Strict D.M.YYYY reading: NULL stays NULL, anything unreadable raises."""
    parsed = f"CAST(try_strptime({c}, '%d.%m.%Y') AS DATE)"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
        f"AND {parsed} IS NOT NULL THEN {parsed} "
        f"ELSE CAST(error('unreadable plan date: ' || {c}) AS DATE) END"
    )


def plan_date_or_null(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END"
    )


def dbl(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def ratio(n: str, d: str) -> str:
    return f"(CASE WHEN {dbl(d)} > 0 THEN {dbl(n)} / {dbl(d)} ELSE 0.0 END)"


def mean(total: str, count: str) -> str:
    return f"(CASE WHEN {count} > 0 THEN {dbl(total)} / {dbl(count)} END)"


def through_yesterday(as_of: dt.date) -> tuple[int, int]:
    y = as_of - dt.timedelta(days=1)
    return y.day, calendar.monthrange(as_of.year, as_of.month)[1]


def through_today(as_of: dt.date) -> tuple[int, int]:
    return as_of.day, calendar.monthrange(as_of.year, as_of.month)[1]


def date_lit(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"
