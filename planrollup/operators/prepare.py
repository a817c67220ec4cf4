"""Row-level preparation of plan lines: period filters, cleaners and the calendar.

Every function is a ``DataFrame -> DataFrame`` step that chains with
``DataFrame.transform``.  Filters test the *stored* year and month columns, so
they reach the Parquet scan as pushed filters before any text is cleaned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planrollup.functions.dates import iso_week, plan_date
from planrollup.functions.numbers import comma_reading, digit_reading, digit_reading_numeric
from planrollup.schema import MEASURES, NUMERIC_MEASURES, TEXT_MEASURES


def filter_year(df: DataFrame, year: int) -> DataFrame:
    """Keep lines whose stored year equals ``year``; NULL years are dropped."""
    return df.where(F.col("year") == F.lit(year))


def filter_months(df: DataFrame, first: int = 1, last: int = 12) -> DataFrame:
    """Keep lines whose stored month lies in ``[first, last]``; months 0 and 13 drop out."""
    return df.where(F.col("month").between(first, last))


def monthly_scope(df: DataFrame, year: int) -> DataFrame:
    """Lines the monthly report reads: stored year ``year`` and a stored month 1 to 12."""
    return filter_months(filter_year(df, year))


def normalize_decimal_comma(df: DataFrame, cols: Iterable[str] = TEXT_MEASURES) -> DataFrame:
    """Replace each text measure by its comma reading (decimal(18,6), minus lost)."""
    return df.withColumns({c: comma_reading(c) for c in cols})


def normalize_digits_only(df: DataFrame, cols: Iterable[str] = MEASURES) -> DataFrame:
    """Replace each measure by its digit reading; numeric columns by their absolute value."""
    mapping = {
        c: digit_reading_numeric(c) if c in NUMERIC_MEASURES else digit_reading(c) for c in cols
    }
    return df.withColumns(mapping)


def read_together(
    df: DataFrame, reading: Callable[[Column, Column], Column], cols: Iterable[str] = TEXT_MEASURES
) -> DataFrame:
    """Replace each text measure by its ``reading``, all of them in one pass over the row's cells.

    This is for reports that need every measure.  With one expression per column
    their generated code is too long for the JVM to compile, and reading a line
    takes twice the time.  A job that needs few measures reads them by column, so
    that the others are left out.
    """
    cols = list(cols)
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("text")) for c in cols])
    read = df.withColumn("_cells", F.transform(cells, lambda cell: reading(cell["text"], cell["name"])))
    return read.withColumns({c: F.get("_cells", F.lit(i)) for i, c in enumerate(cols)}).drop("_cells")


def add_calendar(df: DataFrame) -> DataFrame:
    """Add the parsed ``date``, its ISO ``week`` and replace ``month`` by the date's month."""
    dated = df.withColumn("date", plan_date("date_text"))
    return dated.withColumns({"week": iso_week("date"), "month": F.month("date")})


def add_plan_date(df: DataFrame) -> DataFrame:
    """Add only the parsed ``date``, leaving the stored month untouched."""
    return df.withColumn("date", plan_date("date_text"))


def add_month_end(df: DataFrame, year: int) -> DataFrame:
    """Label each row's stored month with the last day of that month of ``year``."""
    return df.withColumn(
        "end_of_month", F.last_day(F.make_date(F.lit(year), F.col("month"), F.lit(1)))
    )
