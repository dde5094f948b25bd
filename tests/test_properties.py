"""Property tests of the scalar rules over generated values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions import day_first_date, plain_number, profit_cents


@settings(max_examples=1, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)), min_size=50,
                max_size=200))
def test_day_first_round_trip(spark, dates):
    texts = []
    for d in dates:
        texts.append((d, f"{d.day}/{d.month}/{d.year:04d}"))
        texts.append((d, f"{d.day:02d}/{d.month:02d}/{d.year:04d}"))
    df = spark.createDataFrame(texts, "d date, t string")
    assert df.where(day_first_date("t") != F.col("d")).count() == 0
    assert df.where(day_first_date("t").isNull()).count() == 0


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet="0123456789/ -.eE+$,abc", max_size=12), min_size=100, max_size=300))
def test_arbitrary_text_never_fails(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(day_first_date("t").alias("d"), plain_number("t").alias("n")).collect()
    assert len(out) == len(texts)
    for (t,), r in zip([(t,) for t in texts], out):
        if r.n is not None:
            assert float(t.strip(" ")) == r.n


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=50, max_size=200))
def test_rounding_of_half_cents_goes_away_from_zero(spark, mills):
    # values with exactly three decimals ending in 5 are the tie cases
    values = [(m * 10 + 5) / 1000 for m in mills]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(profit_cents("x").alias("y")).collect()]
    for v, y in zip(values, got):
        cents = (abs(round(v * 1000)) + 5) // 10
        assert y == (cents / 100 if v >= 0 else -cents / 100)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k\t", ""]),
                          st.one_of(st.none(), st.text(alphabet="aAbé€𝄞 \t0", max_size=4)),
                          st.one_of(st.none(), st.text(alphabet="xyZ", max_size=3)),
                          st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32))),
                min_size=30, max_size=120))
def test_survivor_is_first_by_code_point_with_nulls_last(spark, rows):
    from ordermart.operators.model import dedup_by_key

    df = spark.createDataFrame(rows, "k string, a string, b string, c double")
    got = {r.k: (r.a, r.b, r.c) for r in dedup_by_key(df, "k", ["a", "b", "c"]).collect()}

    def order(row):
        return tuple((v is None, v if v is not None else 0) for v in row[1:])

    expected = {}
    for row in sorted(rows, key=order):
        expected.setdefault(row[0], row[1:])
    assert got == {k: tuple(None if v is None else v for v in vals) for k, vals in expected.items()}


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(min_value=-10**8, max_value=10**8))),
                min_size=50, max_size=300))
def test_money_total_equals_exact_decimal_sum(spark, rows):
    from decimal import ROUND_HALF_UP, Decimal

    from ordermart.functions import money_total

    # amounts with up to three decimals, so per-line rounding matters
    data = [(g, None if m is None else m / 1000) for g, m in rows]
    df = spark.createDataFrame(data, "g string, x double").repartition(5)
    got = {r.g: r.t for r in df.groupBy("g").agg(money_total("x").alias("t")).collect()}
    expected = {}
    for g, x in data:
        expected.setdefault(g, None)
        if x is not None:
            cents = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            expected[g] = cents if expected[g] is None else expected[g] + cents
    assert got == {g: None if v is None else float(v) for g, v in expected.items()}
