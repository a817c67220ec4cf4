"""Readers that turn spreadsheet-typed measure text into exact decimals.

The sales plan arrives from spreadsheets, so most measures are text such as
``1 234,50 ₽``, ``85,5%``, ``120 шт.`` or ``-``.  The two reports read that text
in two different ways, and both are reproduced here as Column builders so that
every job evaluates them JVM-side inside whole-stage code generation.

* The *comma reading* (monthly report) turns every comma into a dot, deletes
  everything but ASCII digits and dots, drops trailing dots and casts.
* The *digit reading* (weekly report) deletes everything but ASCII digits and
  dots, so a comma is lost rather than read as a decimal mark.  Numeric columns
  are read through their absolute value, because the text form's minus sign is
  deleted too.

In both readings an empty or NULL value reads 0 and the minus sign is lost.
Text that still is not a number (two dots left, or only a dot) fails the job
with a clear message instead of turning silently into NULL, independent of the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from planrollup.functions.reuse import reuse_for_names

#: Exact type of one cleaned measure: twelve integer and six fractional digits.
MEASURE_TYPE = DecimalType(18, 6)

_NOT_DIGIT_OR_DOT = r"[^0-9.]+"
_TRAILING_DOTS = r"\.+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _label(c: Column | str, label: Column | str | None) -> Column:
    """The name of a cell for messages: ``label``, else the name of its column."""
    if label is None:
        label = c if isinstance(c, str) else "value"
    return F.lit(label) if isinstance(label, str) else label


def _to_measure(cleaned: Column, original: Column, label: Column) -> Column:
    """Cast cleaned text to ``MEASURE_TYPE``; empty text gives 0, junk fails.

    The cleaned text is referenced once, so each cell runs its regular
    expressions once; the error branch of the ``coalesce`` runs only for junk.
    """
    text = F.coalesce(F.nullif(cleaned, F.lit("")), F.lit("0"))
    return F.coalesce(
        text.try_cast(MEASURE_TYPE),
        F.raise_error(
            F.concat(F.lit("unreadable number in "), label, F.lit(": '"), original, F.lit("'"))
        ).cast(MEASURE_TYPE),
    )


@reuse_for_names
def comma_reading(c: Column | str, label: Column | str | None = None) -> Column:
    """Read text with a decimal comma: ``'1 234,50 ₽'`` -> 1234.5, ``'-300'`` -> 300."""
    src = F.coalesce(_col(c).cast("string"), F.lit(""))
    cleaned = F.regexp_replace(
        F.regexp_replace(F.translate(src, ",", "."), _NOT_DIGIT_OR_DOT, ""),
        _TRAILING_DOTS,
        "",
    )
    return _to_measure(cleaned, src, _label(c, label))


@reuse_for_names
def digit_reading(c: Column | str, label: Column | str | None = None) -> Column:
    """Keep only digits and dots of text: ``'1 234,50 ₽'`` -> 123450, ``'12.5'`` -> 12.5."""
    src = F.coalesce(_col(c).cast("string"), F.lit(""))
    cleaned = F.regexp_replace(src, _NOT_DIGIT_OR_DOT, "")
    return _to_measure(cleaned, src, _label(c, label))


@reuse_for_names
def digit_reading_numeric(c: Column | str) -> Column:
    """Digit reading of a column that is already numeric: its absolute value, NULL as 0."""
    return F.coalesce(F.abs(_col(c)).cast(MEASURE_TYPE), F.lit(0).cast(MEASURE_TYPE))


#: Text that one of the readings cannot turn into a number, as one pattern:
#: two separators with a digit after the second (comma reading), two dots, or
#: dots without any digit (digit reading).
_UNREADABLE = r"(?s)[,.].*[,.].*[0-9]|\..*\.|^[^0-9]*\.[^0-9]*$"


@reuse_for_names
def unreadable_text(c: Column | str) -> Column:
    """True where either reading of the text would fail the job.

    After deleting all but digits, commas and dots: two or more separators left
    once trailing ones are dropped breaks the comma reading; once commas are
    deleted too, two or more dots, or nothing but dots, breaks the digit reading.
    A separator survives the trimming exactly when a digit follows it, so both
    tests reduce to one pattern over the text as stored.  NULL, empty and
    letters-only text is readable.
    """
    return F.coalesce(_col(c).cast("string").rlike(_UNREADABLE), F.lit(False))


def typed_number(c: Column | str) -> Column:
    """The number in a typed cell as a double; NULL where no digit, or more than one decimal mark, is left.

    A decimal comma counts as a dot, everything but ASCII digits and dots is
    ignored, and the number is negative where the text begins with a minus:
    ``'-1 234,5 ₽'`` -> -1234.5.
    """
    text = _col(c)
    size = F.regexp_replace(F.regexp_replace(F.translate(text, ",", "."), _NOT_DIGIT_OR_DOT, ""), _TRAILING_DOTS, "")
    number = size.try_cast("double")
    return F.when(text.rlike(r"(?U)^\s*-"), -number).otherwise(number)


def signed_number(c: Column | str) -> Column:
    """The number in typed text, with decimal comma and leading minus; NULL where there is none.

    Every other sign, unit and space is ignored: ``'-1 234,50 ₽'`` -> -1234.5.
    """
    kept = F.regexp_replace(F.translate(_col(c), ",−", ".-"), r"[^0-9.\-]", "")
    return F.regexp_replace(kept, _TRAILING_DOTS, "").try_cast(MEASURE_TYPE)
