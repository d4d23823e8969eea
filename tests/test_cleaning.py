"""Cleaning, typing and validation expressions on small hand-made values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paystar.functions import cleaning as C
from paystar.functions.numeric import rounded_mean, safe_percent, total_compensation


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("HRA/DEPT", "Hra/Dept"),
        ("CHILDREN'S SVCS", "Children'S Svcs"),
        ("  police dept  ", "Police Dept"),
        ("2ND AVE", "2nd Ave"),
        ("   ", ""),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, text, expected):
    assert _one(spark, C.title_case("v"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("$80,000.00", Decimal("80000.00")),
        (" $1.00 ", Decimal("1.00")),
        ("$-12.50", Decimal("-12.50")),
        ("-$12.50", Decimal("-12.50")),
        ("$20.005", Decimal("20.01")),
        ("-20.005", Decimal("-20.01")),
        ("", None),
        ("$", None),
        (None, None),
    ],
)
def test_parse_money(spark, text, expected):
    assert _one(spark, C.parse_money("v"), text) == expected


@pytest.mark.parametrize("text", ["N/A", "-", ".", "1000000000000"])
def test_bad_money_fails(spark, text):
    with pytest.raises(Exception):
        _one(spark, C.parse_money("v"), text)
    assert _one(spark, C.parse_money("v", strict=False), text) is None


@pytest.mark.parametrize("text", ["2020.0", "40000", "20x"])
def test_bad_year_fails(spark, text):
    with pytest.raises(Exception):
        _one(spark, C.parse_year("v"), text)


def test_hours_keep_commas_invalid(spark):
    assert _one(spark, C.parse_hours("v"), " 1820 ") == Decimal("1820.00")
    with pytest.raises(Exception):
        _one(spark, C.parse_hours("v"), "1,820")


def test_dates(spark):
    import datetime as dt

    assert _one(spark, C.parse_date("v"), "3/5/2015") == dt.date(2015, 3, 5)
    assert _one(spark, C.parse_date("v"), " 03/05/2015 ") == dt.date(2015, 3, 5)
    assert _one(spark, C.parse_date("v"), "  ") is None
    with pytest.raises(Exception):
        _one(spark, C.parse_date("v"), "02/30/2020")


@pytest.mark.parametrize(
    "text,invalid",
    [("$-100.00", True), (" $1.00", True), ("-$12.50", False), ("-", False), (".", False),
     ("$1,234.50", False), ("", False), ("   ", False), (None, False), ("12a", True)],
)
def test_money_pattern(spark, text, invalid):
    assert _one(spark, C.fails_pattern("v", C.MONEY_PATTERN), text) is invalid


@pytest.mark.parametrize(
    "text,invalid",
    [("3/5/2015", True), ("02/30/2020", False), ("01/15/2010", False), ("01/15/2010\n", True),
     ("01/15/2010 ", True), (None, False), ("", False)],
)
def test_date_pattern(spark, text, invalid):
    assert _one(spark, C.fails_pattern("v", C.DATE_PATTERN), text) is invalid


def test_blank_is_spaces_only(spark):
    assert _one(spark, C.is_blank("v"), "   ") is True
    assert _one(spark, C.is_blank("v"), "\t") is False


def test_mean_rounds_once(spark):
    # 100.00 over 20001 rows: a mean first rounded to 6 places would round up to 0.01
    rows = [(Decimal("100.00"),)] + [(Decimal("0.00"),)] * 20000
    df = spark.createDataFrame(rows, "x decimal(14,2)")
    assert df.agg(rounded_mean("x")).first()[0] == Decimal("0.00")


def test_mean_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),)], "x decimal(14,2)")
    assert df.agg(rounded_mean("x")).first()[0] == Decimal("0.01")
    neg = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0.00"),)], "x decimal(14,2)")
    assert neg.agg(rounded_mean("x")).first()[0] == Decimal("-0.01")


def test_percent(spark):
    df = spark.createDataFrame([(4, 14), (1, 0), (None, 3)], "a bigint, b bigint")
    got = [r[0] for r in df.select(safe_percent("a", "b")).collect()]
    assert got == [Decimal("28.57"), None, None]


def test_compensation_counts_missing_as_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), None, Decimal("-1.50"))], "g decimal(14,2), o decimal(14,2), t decimal(14,2)"
    )
    assert df.select(total_compensation("g", "o", "t")).first()[0] == Decimal("8.50")


def test_shapes(spark):
    assert _one(spark, C.value_shape("v"), "$84,000.00 ab") == "$99,999.99 AA"
    assert _one(spark, F.col("v"), None) is None
