"""The two readings of spreadsheet-typed measure text, cell by cell."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from planrollup.functions.numbers import comma_reading, digit_reading, unreadable_text
from planrollup.operators.prepare import read_together

CASES = [
    # text, comma reading, digit reading
    ("1 234,50 ₽", Decimal("1234.5"), Decimal("123450")),
    ("85,5%", Decimal("85.5"), Decimal("855")),
    ("120 шт.", Decimal("120"), Decimal("120")),
    ("-300", Decimal("300"), Decimal("300")),
    ("12.5", Decimal("12.5"), Decimal("12.5")),
    (",5", Decimal("0.5"), Decimal("5")),
    (".5", Decimal("0.5"), Decimal("0.5")),
    ("5.", Decimal("5"), Decimal("5")),
    ("", Decimal("0"), Decimal("0")),
    ("-", Decimal("0"), Decimal("0")),
    ("нет", Decimal("0"), Decimal("0")),
    (None, Decimal("0"), Decimal("0")),
]


def _read(spark, reading, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(reading("t")).collect()]


def test_comma_reading(spark):
    got = _read(spark, comma_reading, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_digit_reading(spark):
    got = _read(spark, digit_reading, [c[0] for c in CASES])
    assert got == [c[2] for c in CASES]


@pytest.mark.parametrize(
    "reading, text",
    [
        (comma_reading, "1.234,5"),
        (comma_reading, "1,2,3"),
        (digit_reading, "1.2.3"),
        (digit_reading, "."),
        (digit_reading, "Ф.И.О."),
    ],
)
def test_unreadable_text_fails_the_job(spark, reading, text):
    with pytest.raises(SparkRuntimeException, match="unreadable number"):
        _read(spark, reading, ["1", text])


def test_unreadable_text_flags_exactly_the_failing_cells(spark):
    texts = ["1 234,50", "", None, "1.2.3", ".", "1,2,3", "abc", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    flags = [r[0] for r in df.select(unreadable_text("t")).collect()]
    assert flags == [False, False, False, True, True, True, False, False]
    assert df.where(~unreadable_text("t")).select(comma_reading("t"), digit_reading("t")).count() == 5
    assert df.select(F.col("t")).count() == len(texts)


def test_cells_read_together_equal_cells_read_by_column(spark):
    texts = spark.createDataFrame([(t, "7") for t, _, _ in CASES], "stock string, ads_plan string")
    for place, reading in ((1, comma_reading), (2, digit_reading)):
        read = read_together(texts, reading, ["ads_plan", "stock"])
        assert [tuple(r) for r in read.collect()] == [(c[place], Decimal(7)) for c in CASES]
    broken = spark.createDataFrame([("1.2.3",)], "stock string")
    with pytest.raises(SparkRuntimeException, match="unreadable number in stock: '1.2.3'"):
        read_together(broken, digit_reading, ["stock"]).collect()
