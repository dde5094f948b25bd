"""Jobs over a stored mart: later deliveries, reports, audits, rejected lines."""

from __future__ import annotations

import json
import os

import pytest

from ordermart import jobs
from ordermart.plans import incremental
from ordermart.plans.mart import MART_TABLES, Mart, refresh_mart
from ordermart.sources.tables import  parquet_feeds, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def mart(spark, small_dir, scratch):
    mart = Mart(spark, os.path.join(scratch, "mart"), schema="stored_mart_test")
    refresh_mart(spark, parquet_feeds(small_dir), mart)
    return mart


def test_delivery_again_or_after_a_stop_adds_nothing(spark, small_dir, mart, monkeypatch):
    records = read_table(spark, small_dir, "order_json")
    readable = jobs.json_orders.land_order_json(records)[0].count()
    landed, facts = mart.current("bronze_orders_landing").n, mart.current("fact_orders").n

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "type_order_lines", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.add_json_delivery(records, mart)
    assert (mart.current("bronze_orders_landing").n, mart.current("fact_orders").n) == (landed + readable, facts)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "merge_summaries", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.add_json_delivery(records, mart)
    first = _rows(incremental.add_json_delivery(records, mart))
    again = _rows(incremental.add_json_delivery(records, mart))
    assert first == again == _rows(jobs.model.profit_summary(mart.table("fact_orders")))
    assert mart.table("bronze_orders_landing").count() == landed + readable
    assert mart.table("bronze_order_json_quarantine").count() == records.count() - readable
    assert mart.inspect("fact_orders", count_only=True).first().n == mart.table("fact_orders").count()


def test_order_of_deliveries_does_not_matter(spark, small_dir, scratch):
    records = read_table(spark, small_dir, "order_json")
    files = sorted(r.feed_file for r in records.select("feed_file").distinct().collect())
    found = []
    for i, order in enumerate([files, files[::-1]]):
        mart = Mart(spark, os.path.join(scratch, str(i)), schema="delivery_order_test")
        refresh_mart(spark, parquet_feeds(small_dir), mart)
        for name in order:
            incremental.add_json_delivery(records.where(records.feed_file == name), mart)
        found.append(_rows(mart.table("fact_profit_summary")))
    assert found[0] == found[1]


def test_delivery_without_readable_records_keeps_the_summary(spark, mart):
    before = _rows(mart.table("fact_profit_summary"))
    # made-up unreadable bodies
    broken = spark.createDataFrame([("x.json", 1, "{oops"), ("x.json", 2, None)], "feed_file string, record_no bigint, body string")
    assert _rows(incremental.add_json_delivery(broken, mart)) == before
    assert _rows(mart.table("bronze_order_json_quarantine").select("record_no")) == [(1,), (2,)]


def test_reports_show_stored_rows_and_name_a_missing_table(spark, mart, scratch):
    mart.write("fact_orders", mart.table("fact_orders").where("year(order_date) = 2016"))
    found = jobs.reports_from_stored_mart(spark, mart.location)
    assert {r.year for r in found.where("report = 'order_years'").collect()} == {2016}
    with pytest.raises(KeyError, match="bronze_orders_landing"):
        jobs.reports_from_stored_mart(spark, os.path.join(scratch, "nothing"))


def test_audit_passes_after_a_refresh_and_finds_damage(spark, small_dir, mart):
    fresh = jobs.audit_stored_mart(spark, small_dir, mart.location).collect()
    assert [r.table for r in fresh] == [t for t, _ in MART_TABLES]
    assert all(r.passed for r in fresh)
    contacts = mart.table("dim_customers_contact")
    one = contacts.limit(1)
    mart.write("dim_customers_contact", contacts.unionByName(one))
    damaged = {r.table: r for r in jobs.audit_stored_mart(spark, small_dir, mart.location).collect()}
    assert [t for t, r in damaged.items() if not r.passed] == ["dim_customers_contact"]
    assert damaged["dim_customers_contact"].extra_rows == 1


def test_segment_at_order_time(spark):
    fact = spark.sql("""SELECT * FROM VALUES ('a', DATE'2015-01-01', 1.0D), ('a', DATE'2017-06-30', 2.0D), ('a', DATE'2017-06-29', CAST(NULL AS DOUBLE)),
        ('a', NULL, 9.0D), ('b', DATE'2017-01-01', 9.0D) AS t(customer_id, order_date, profit)""")
    history = spark.sql("""SELECT * FROM VALUES ('a', DATE'2016-12-31', DATE'2017-06-30', 'Home'), ('a', DATE'2017-06-30', NULL, 'Office')
        AS t(customer_id, valid_from, valid_to, segment)""")
    found = jobs.history.profit_by_segment_at_order_time(fact, history)
    assert _rows(found) == [(2015, "Home", 1, 1, 1.0), (2017, "Home", 1, 1, None), (2017, "Office", 1, 0, 2.0)]
