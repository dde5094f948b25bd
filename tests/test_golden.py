"""Hand-written feeds with known results: padding, day-first dates, rounding
ties, unknown and blank keys, duplicate customers and products.

All names, emails and phone numbers below are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.operators import customers as cust_ops
from ordermart.operators import reports
from ordermart.plans.frames import MartFrames

ORDER_SCHEMA = ("row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
                "customer_id string, product_id string, quantity bigint, price double, discount double, "
                "profit double, feed_file string, landed_at timestamp")
CUSTOMER_SCHEMA = ("customer_id string, customer_name string, email string, phone string, address string, "
                   "country string, city string, state string, segment string, region string, postal_code string, "
                   "workbook string, sheet_row bigint")
PRODUCT_SCHEMA = "product_id string, category string, sub_category string, product_name string, state string, unit_price string"

T = dt.datetime(2017, 1, 10, 12, 0)


def _order(row_id, order_id, order_date, customer_id, product_id, discount, profit):
    return (row_id, order_id, order_date, "5/4/2016", "Standard", customer_id, product_id, 1, 10.0, discount, profit,
            "f1.json", T)


def _customer(cid, name, email, phone, postal, row):
    return (cid, name, email, phone, "1 Main St", "Freedonia", "Town", "State", "Consumer", "East", postal,
            "customer_export_2016-12-31_r00.xlsx", row)


@pytest.fixture(scope="module")
def mart(spark):
    orders = spark.createDataFrame([
        _order(1, " O-1 ", "3/4/2016", " C-1 ", "P-1", 0.2, 1.005),
        _order(2, "O-1", "03/04/2016", "C-1", "P-1", 0.0, 2.675),
        _order(3, "O-2", "31/12/2016", "C-2", "P-2", 0.8, -10.0),
        _order(4, "O-3", "1/1/2017", "C-2", "P-9", 0.0, 4.0),
        _order(5, "O-4", "2/1/2017", "C-9", "P-2", 0.0, 8.0),
        _order(6, "O-5", "3/1/2017", None, "P-1", 0.0, 16.0),
        _order(7, "O-6", "4/1/2017", "C-3", None, 0.0, 32.0),
        _order(8, None, None, "  ", "P-1", 0.0, 64.0),
    ], ORDER_SCHEMA)
    custs = spark.createDataFrame([
        _customer("C-1", " Alpha Co", " a@example.com ", "(555) 010-0001x7", "01234", 2),
        _customer("C-1 ", "Zeta Co", "z@example.com", "555.010.0009", "01234", 3),
        _customer("C-2", "Beta Co", "#ERROR!", "#ERROR!", "20000", 4),
        _customer("C-3", "Gamma Co", None, None, None, 5),
        _customer(None, "No Key", None, None, None, 6),
        _customer("  ", "Blank Key", None, None, None, 7),
    ], CUSTOMER_SCHEMA)
    prods = spark.createDataFrame([
        ("P-1", "Furniture", "Tables", 'Desk, 48" wide', "East", "100.0"),
        ("P-1", "Furniture", "Tables", 'Desk, 48" wide', "West", "110.0"),
        (" P-2", "Technology ", "Phones", "Handset\nblack", "East", "20.5"),
        (None, "Furniture", "Chairs", "Stool", "East", "5.0"),
    ], PRODUCT_SCHEMA)
    return MartFrames(orders, custs, prods)


def test_customer_dimension(mart):
    rows = sorted((r.customer_id, r.customer_name) for r in mart.dim_customers.collect())
    assert rows == [("C-1", "Alpha Co"), ("C-2", "Beta Co"), ("C-3", "Gamma Co")]


def test_contact_dimension_cleaning(mart):
    rows = {r.customer_id: (r.email, r.phone) for r in mart.dim_contacts.collect()}
    assert rows == {"C-1": ("a@example.com", "55501000017"), "C-2": ("", ""), "C-3": (None, None)}


def test_product_dimension_keeps_lowest_price_row(mart):
    rows = sorted((r.product_id, r.unit_price) for r in mart.dim_products.collect())
    assert rows == [("P-1", 100.0), ("P-2", 20.5)]


def test_fact_and_summary_counts(mart):
    assert mart.fact.count() == 6
    assert mart.summary.count() == 5
    assert len(mart.fact.columns) == 24


def test_profit_rounds_per_line_before_summing(mart):
    rows = reports.profit_by_year(mart.fact).collect()
    assert [(r.year, r.total_profit) for r in rows] == [(None, 64.0), (2016, -6.31), (2017, 12.0)]


def test_profit_by_year_category_uses_known_products(mart):
    rows = reports.profit_by_year_category(mart.fact, mart.dim_products).collect()
    assert [(r.year, r.category, r.total_profit) for r in rows] == [
        (None, "Furniture", 64.0), (2016, "Furniture", 3.69), (2016, "Technology", -10.0),
        (2017, "Technology", 8.0)]


def test_profit_by_customer_ranked(mart):
    rows = reports.profit_by_customer(mart.fact, mart.dim_customers).collect()
    assert [(r.customer_id, r.total_profit) for r in rows] == [("C-1", 3.69), ("C-2", -6.0)]


def test_profit_by_customer_year_order(mart):
    rows = reports.profit_by_customer_year(mart.fact, mart.dim_customers).collect()
    assert [(r.customer_id, r.year, r.total_profit) for r in rows] == [
        ("C-1", 2016, 3.69), ("C-2", 2016, -10.0), ("C-2", 2017, 4.0)]


def test_order_years_null_first(mart):
    assert [r.year for r in reports.order_years(mart.fact).collect()] == [None, 2016, 2017]


def test_missing_phone_lines(mart):
    rows = reports.orders_missing_phone(mart.fact).collect()
    assert sorted((r.customer_id, r.product_id) for r in rows) == sorted(
        [("C-2", "P-2"), ("C-2", "P-9"), ("C-9", "P-2"), ("", "P-1")])


def test_truncated_discount_option(mart):
    from ordermart.operators.model import type_order_lines

    typed = type_order_lines(mart.landed_orders, truncate_discount=True)
    assert dict(typed.select("row_id", "discount").collect()) == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 8: 0}
    kept = type_order_lines(mart.landed_orders)
    assert dict(kept.select("row_id", "discount").collect())[3] == 0.8


def test_summary_totals_equal_fact_total(mart):
    fact_total = mart.fact.agg(F.sum("profit")).first()[0]
    summary_total = mart.summary.agg(F.sum("total_profit")).first()[0]
    assert summary_total == pytest.approx(fact_total)


def test_rank_in_region_and_lifetime(mart):
    ranks = {r.customer_id: r.rank for r in cust_ops.customer_rank_in_region(mart.fact, mart.dim_customers).collect()}
    assert ranks == {"C-1": 1, "C-2": 2}


def test_rejected_price_texts(spark):
    from ordermart.operators.landing import rejected_prices, unconverted_prices

    # made-up price list rows
    raw = spark.createDataFrame(
        [(" P-1", "East", "abc"), ("P-2", "West", "12.5"), ("P-3", None, "$12.00"), ("P-4", "East", None),
         ("P-5", "East", "")],
        "product_id string, state string, unit_price string")
    rows = sorted((r.product_id, r.price_text) for r in rejected_prices(raw).collect())
    assert rows == [("P-1", "abc"), ("P-3", "$12.00"), ("P-5", "")]
    assert unconverted_prices(raw).first().n == 3


def test_history_versions_and_upsert(spark):
    from ordermart.operators import history
    from ordermart.operators.landing import land_customers

    # made-up customer exports: C-1 changes email and changes back, C-2 stops appearing
    def row(cid, email, book, n, name="Acme"):
        return (cid, name, email, "555 0100", "1 Main St", "Freedonia", "Town", "State", "Consumer", "East",
                "01234", book, n)

    b1, b2, b3 = ("customer_export_2016-12-31_r00.xlsx", "customer_export_2017-06-30_r00.xlsx",
                  "customer_export_2017-12-31_r00.xlsx")
    raw = spark.createDataFrame([
        row("C-1", "a@example.com", b1, 2), row("C-2", "c@example.com", b1, 3),
        row("C-1", "b@example.com", b2, 2), row("C-2", "c@example.com", b2, 3),
        row("C-1", "a@example.com", b3, 2),
    ], CUSTOMER_SCHEMA)
    landed = land_customers(raw)
    versions = sorted((r.customer_id, str(r.valid_from), str(r.valid_to), r.is_current, r.email)
                      for r in history.scd2_history(landed).collect())
    assert versions == [
        ("C-1", "2016-12-31", "2017-06-30", False, "a@example.com"),
        ("C-1", "2017-06-30", "2017-12-31", False, "b@example.com"),
        ("C-1", "2017-12-31", "None", True, "a@example.com"),
        ("C-2", "2016-12-31", "None", True, "c@example.com"),
    ]
    survivors = history.export_survivors(landed)
    dim = None
    for book in history.export_order(landed):
        dim = history.merge_export(dim, survivors.where(survivors.workbook == book))
    again = history.merge_export(dim, survivors.where(survivors.workbook == b2))
    final = {r.customer_id: (r.email, r.source_workbook) for r in dim.collect()}
    assert final == {"C-1": ("a@example.com", b3), "C-2": ("c@example.com", b2)}
    assert {r.customer_id: (r.email, r.source_workbook) for r in again.collect()} == final
