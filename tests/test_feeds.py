"""Damaged feeds and logs: report what is wrong, never load a file twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.history import scd2_history
from ordermart.operators.landing import land_customers
from ordermart.plans import incremental
from ordermart.plans.mart import Mart


@pytest.mark.parametrize("table, column, check", [
    ("product_catalog", "unit_price", "products_columns"), ("order_lines", "ship_mode", "orders_columns"),
    ("order_lines", "order_id", "orders_columns"), ("customer_sheet", "customer_id", "customers_columns")])
def test_checks_report_a_missing_column(spark, small_dir, scratch, table, column, check):
    for name in ("order_lines", "customer_sheet", "product_catalog"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (df.drop(column) if name == table else df).write.parquet(f"{scratch}/{name}.parquet")
    columns = {r.check: r for r in jobs.check_required_columns(spark, scratch).collect()}
    assert len(columns) == 3 and columns[check].missing == column
    suite = {r.check: r for r in jobs.run_quality_suite(spark, scratch).collect()}
    assert len(suite) == 8 and suite[check].observed == f"missing: {column}"


def test_unreadable_log_stops_the_load(spark, small_dir, scratch):
    orders = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    assert incremental.append_new_order_files(spark, orders, scratch).count() > 0
    before = incremental.appended_landing(spark, scratch).count()
    log = os.path.join(scratch, "_loaded_files")
    part = next(os.path.join(d, f) for d, _, files in os.walk(log) for f in files if f.startswith("part-"))
    whole = open(part, "rb").read()
    with open(part, "wb") as f:  # damaged on purpose
        f.write(b"PAR1 not a table")
    with pytest.raises(Exception):
        incremental.append_new_order_files(spark, orders, scratch)
    with open(part, "wb") as f:
        f.write(whole)
    for name in os.listdir(os.path.dirname(part)):
        if name.endswith(".crc"):
            os.remove(os.path.join(os.path.dirname(part), name))
    assert incremental.append_new_order_files(spark, orders, scratch).count() == 0
    assert incremental.appended_landing(spark, scratch).count() == before


def test_unparsed_dates_are_stored(spark, small_dir, scratch):
    jobs.type_order_lines(spark, small_dir, scratch)
    got = {r["column"]: r.unparsed for r in Mart(spark, scratch).table("bronze_orders_unparsed_dates").collect()}
    assert set(got) == {"order_date", "ship_date"} and all(n > 0 for n in got.values())


def test_history_sees_a_change_of_padding_in_the_city(spark):
    names = ["customer_id", "customer_name", "email", "phone", "address", "country", "city", "state", "segment", "region", "postal_code"]
    row = dict.fromkeys(names, "x")
    rows = [{**row, "city": c, "workbook": f"export-{d}.xlsx", "sheet_row": 2} for c, d in ((" Lund", "2016-12-31"), ("Lund", "2017-06-30"))]
    versions = scd2_history(land_customers(spark.createDataFrame(rows))).orderBy("valid_from").collect()
    assert [v.city for v in versions] == [" Lund", "Lund"]


def test_returns_of_a_resent_notice_count_once(spark):
    from ordermart.operators.returns import refunds_per_line

    rows = [(1, 10, 5.0, "a", 1), (1, 10, 5.0, "b", 2), (2, 10, None, "a", 1), (3, None, 1.005, "a", 1)]
    df = spark.createDataFrame(rows, "return_id long, row_id long, refund double, feed_file string, landed_at long")
    got = {r.row_id: (r.notices, float(r.refunds)) for r in refunds_per_line(df.select("*", F.lit("Return").alias("kind"))).collect()}
    assert got == {10: (2, 5.0), None: (1, 1.01)}
