"""Scalar rules: trimming, day-first dates, numbers, rounding, cleaning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.functions import (
    bad_date_text,
    clean_email,
    clean_phone,
    day_first_date,
    money_total,
    plain_number,
    profit_cents,
    strip_spaces,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("text,expected", [
    ("3/4/2016", dt.date(2016, 4, 3)),
    ("03/04/2016", dt.date(2016, 4, 3)),
    (" 3/4/2016 ", dt.date(2016, 4, 3)),
    ("29/2/2016", dt.date(2016, 2, 29)),
    ("31/2/2016", None),
    ("4/13/2016", None),
    ("3/4/16", None),
    ("2016-04-03", None),
    ("", None),
    ("003/4/2016", None),
    ("abc", None),
    (None, None),
])
def test_day_first_dates(spark, text, expected):
    assert _one(spark, day_first_date, text) == expected


@pytest.mark.parametrize("text,bad", [("31/2/2016", True), ("", True), ("3/4/2016", False), (None, False)])
def test_bad_date_text(spark, text, bad):
    assert _one(spark, bad_date_text, text) is bad


@pytest.mark.parametrize("text,expected", [
    ("20.50", 20.5), (" 20.5 ", 20.5), ("-3", -3.0), ("1e3", 1000.0), (".5", 0.5), ("7.", 7.0),
    ("abc", None), ("N/A", None), ("", None), ("$12.00", None), ("1,299.00", None), (None, None),
])
def test_plain_numbers(spark, text, expected):
    assert _one(spark, plain_number, text) == expected


@pytest.mark.parametrize("value,expected", [
    (12.345, 12.35), (1.005, 1.01), (-1.005, -1.01), (2.675, 2.68), (-0.001, 0.0), (None, None)])
def test_profit_rounds_half_away_from_zero(spark, value, expected):
    assert _one(spark, profit_cents, value, "double") == expected


def test_trim_removes_only_spaces(spark):
    assert _one(spark, strip_spaces, " a\t ") == "a\t"
    assert _one(spark, strip_spaces, " b ") == " b"
    assert _one(spark, strip_spaces, "   ") == ""


@pytest.mark.parametrize("email,expected", [
    (" a@example.com ", "a@example.com"), ("#ERROR!", ""), ("x#ERROR!@example.com", "x@example.com"),
    ("A@EXAMPLE.COM", "A@EXAMPLE.COM"), (None, None)])
def test_clean_email(spark, email, expected):
    assert _one(spark, clean_email, email) == expected


@pytest.mark.parametrize("phone,expected", [
    ("(012) 345-6789 x12", "012345678912"), ("n/a", ""), ("#ERROR!", ""), ("555.010.0009", "5550100009"),
    (None, None)])
def test_clean_phone(spark, phone, expected):
    assert _one(spark, clean_phone, phone) == expected


def test_money_total_is_exact_and_partition_independent(spark):
    values = [(0.1,), (0.2,), (0.3,), (1.005,), (None,)] * 200
    df = spark.createDataFrame(values, "x double")
    one = df.coalesce(1).agg(money_total("x")).first()[0]
    many = df.repartition(7).agg(money_total("x")).first()[0]
    assert one == many == 322.0
    assert spark.createDataFrame([(None,)], "x double").agg(money_total("x")).first()[0] is None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rules_do_not_depend_on_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert _one(spark, day_first_date, "31/2/2016") is None
        assert _one(spark, day_first_date, "3/4/2016") == dt.date(2016, 4, 3)
        assert _one(spark, plain_number, "abc") is None
        assert _one(spark, plain_number, "1e3") == 1000.0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_strict_typing_fails_on_malformed_dates(spark):
    from pyspark.errors import PySparkException

    from ordermart.operators.model import type_order_lines

    orders = spark.createDataFrame(
        [(1, "O-1", "3/4/2016", "4/13/2016", "Standard", "C-1", "P-1", 1, 1.0, 0.0, 1.0)],
        "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
        "customer_id string, product_id string, quantity bigint, price double, discount double, profit double")
    assert type_order_lines(orders).first().ship_date is None
    with pytest.raises(PySparkException, match="4/13/2016"):
        type_order_lines(orders, on_error="raise").collect()
    with pytest.raises(ValueError):
        type_order_lines(orders, on_error="ignore")


def test_number_text_must_end_with_the_number(spark):
    df = spark.createDataFrame([("12.5\n",), ("12.5",), ("3/4/2016\n",)], "t string")
    assert [r[0] for r in df.select(plain_number("t")).collect()] == [None, 12.5, None]
    assert df.where(day_first_date("t").isNotNull()).count() == 0
