"""Stored tables: replace on rewrite, refresh twice, resume after a stop,
missing feeds, catalog registration."""

from __future__ import annotations

import os

import pytest

from ordermart.operators.model import fact_orders
from ordermart.plans.frames import MartFrames
from ordermart.plans.mart import MART_TABLES, Mart, refresh_mart
from ordermart.sources.tables import Feed, FeedMissingError, check_feeds_present, parquet_feeds


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_write_replaces_and_registers(spark, scratch):
    mart = Mart(spark, scratch, schema="mart_test_replace")
    mart.write("t", spark.range(3))
    mart.write("t", spark.range(5))
    assert mart.table("t").count() == 5
    assert spark.table("mart_test_replace.t").count() == 5


def test_refresh_twice_gives_identical_tables(spark, small_dir, scratch):
    mart = Mart(spark, scratch, schema="mart_test_twice")
    first = _rows(refresh_mart(spark, parquet_feeds(small_dir), mart))
    tables1 = {t: _rows(mart.table(t)) for t, _ in MART_TABLES}
    second = _rows(refresh_mart(spark, parquet_feeds(small_dir), mart))
    tables2 = {t: _rows(mart.table(t)) for t, _ in MART_TABLES}
    assert [r[:2] for r in first] == [r[:2] for r in second]
    assert tables1 == tables2
    assert all(r[2] for r in second)


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after", [1, 5, 7])
def test_resume_after_stop_matches_uninterrupted(spark, small_dir, scratch, stop_after):
    feeds = parquet_feeds(small_dir)
    clean = Mart(spark, os.path.join(scratch, "clean"), schema="mart_test_clean")
    refresh_mart(spark, feeds, clean)
    mart = Mart(spark, os.path.join(scratch, "stopped"), schema="mart_test_stopped")
    seen = []

    def hook(commit):
        seen.append(commit.table)
        if len(seen) == stop_after:
            raise Stop()

    with pytest.raises(Stop):
        refresh_mart(spark, feeds, mart, on_written=hook, parallel=False)
    # a half-written next version must never be read
    spark.range(2).write.parquet(mart.next_version_path(MART_TABLES[stop_after][0]))
    out = refresh_mart(spark, feeds, mart, resume=True).collect()
    rebuilt = {r.table: r.rebuilt for r in out}
    assert [rebuilt[t] for t, _ in MART_TABLES] == [False] * stop_after + [True] * (8 - stop_after)
    for t, _ in MART_TABLES:
        assert _rows(mart.table(t)) == _rows(clean.table(t)), t


def test_resume_rebuilds_when_a_feed_changes(spark, small_dir, data_root, scratch):
    mart = Mart(spark, scratch, schema="mart_test_change")
    refresh_mart(spark, parquet_feeds(small_dir), mart)
    feeds = parquet_feeds(small_dir)
    feeds["products"] = Feed("products", os.path.join(data_root, "odd", "product_catalog.parquet"))
    out = {r.table: r.rebuilt for r in refresh_mart(spark, feeds, mart, resume=True).collect()}
    assert out["bronze_orders_landing"] is False and out["dim_customers"] is False
    assert out["bronze_products_landing"] and out["dim_products_details"] and out["fact_orders"]


def test_missing_feed_fails_before_any_write(spark, small_dir, scratch):
    feeds = parquet_feeds(small_dir)
    feeds["customers"] = Feed("customers", os.path.join(scratch, "nowhere", "customers.xlsx"))
    mart = Mart(spark, os.path.join(scratch, "mart"), schema="mart_test_missing")
    with pytest.raises(FeedMissingError, match="customers"):
        refresh_mart(spark, feeds, mart)
    assert mart.latest_commits() == {}
    assert not os.path.exists(os.path.join(scratch, "mart"))


def test_feed_presence_report(spark, small_dir, scratch):
    paths = {"orders": os.path.join(small_dir, "order_lines.parquet"),
             "customers": os.path.join(scratch, "missing"),
             "products": os.path.join(small_dir, "product_*.parquet")}
    out = {r.feed: (r.path, r.found) for r in check_feeds_present(spark, paths).collect()}
    assert out == {"orders": (paths["orders"], True), "customers": (paths["customers"], False),
                   "products": (paths["products"], True)}
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert check_feeds_present(spark, {"orders": empty}).first().found is False


def test_parallel_stop_leaves_only_whole_tables(spark, small_dir, scratch):
    feeds = parquet_feeds(small_dir)
    mart = Mart(spark, scratch, schema="mart_test_parallel_stop")

    def hook(commit):
        if commit.table.startswith("dim_"):
            raise Stop()

    with pytest.raises(Stop):
        refresh_mart(spark, feeds, mart, on_written=hook)
    out = {r.table: r.rebuilt for r in refresh_mart(spark, feeds, mart, resume=True).collect()}
    assert not any(out[t] for t in ["bronze_orders_landing", "bronze_customers_landing", "bronze_products_landing"])
    assert out["fact_orders"] and out["fact_profit_summary"]


def test_reports_over_stored_tables_equal_lazy_reports(spark, small_dir, scratch):
    from ordermart.operators import customers, reports
    from ordermart.plans.frames import StoredFrames

    mart = Mart(spark, scratch, schema="mart_test_stored")
    refresh_mart(spark, parquet_feeds(small_dir), mart)
    stored, lazy = StoredFrames(mart), MartFrames.from_folder(spark, small_dir)
    for build in (lambda m: reports.profit_by_year_category(m.fact, m.dim_products),
                  lambda m: reports.profit_by_customer_year(m.fact, m.dim_customers),
                  lambda m: customers.order_totals(m.fact),
                  lambda m: reports.profit_by_year_from_summary(m.summary)):
        assert _rows(build(stored)) == _rows(build(lazy))


def test_catalog_tables_answer_sql_reports(spark, small_dir, scratch):
    from ordermart.operators import reports
    from ordermart.plans.frames import StoredFrames

    mart = Mart(spark, scratch, schema="mart_test_sql")
    refresh_mart(spark, parquet_feeds(small_dir), mart)
    by_year = spark.sql("""
        SELECT year(order_date) AS year, round(sum(profit), 2) AS total_profit
        FROM mart_test_sql.fact_orders GROUP BY year(order_date) ORDER BY year""").collect()
    expected = reports.profit_by_year(StoredFrames(mart).fact).collect()
    assert [r.year for r in by_year] == [r.year for r in expected]
    assert all(abs(a.total_profit - b.total_profit) < 0.011 for a, b in zip(by_year, expected))
    by_category = spark.sql("""
        SELECT year(f.order_date) AS year, p.category, round(sum(f.profit), 2) AS total_profit
        FROM mart_test_sql.fact_orders f JOIN mart_test_sql.dim_products_details p ON f.product_id = p.product_id
        GROUP BY year(f.order_date), p.category ORDER BY year, p.category""").collect()
    assert len(by_category) == reports.profit_by_year_category(
        StoredFrames(mart).fact, StoredFrames(mart).dim_products).count()
    counts = spark.sql("SELECT count(*) AS n FROM mart_test_sql.dim_customers_contact").first().n
    assert counts == mart.table("dim_customers_contact").count()


def test_incremental_json_loads_read_only_new_files(spark, scratch):
    import json

    from ordermart.plans.incremental import append_new_json_files, appended_landing, unseen_files

    # made-up order records, two files now and one later
    def write(name, rows):
        with open(os.path.join(scratch, "in", name), "w") as f:
            json.dump([{"Row ID": r, "Order ID": f" O-{r} ", "Profit": 1.5} for r in rows], f, indent=2)

    os.makedirs(os.path.join(scratch, "in"))
    location = os.path.join(scratch, "mart")
    write("a.json", [1, 2])
    write("b.json", [3])
    first = {r.feed_file: r.rows for r in append_new_json_files(spark, os.path.join(scratch, "in"), location).collect()}
    assert first == {"a.json": 2, "b.json": 1}
    assert append_new_json_files(spark, os.path.join(scratch, "in"), location) is None
    write("c.json", [4, 5, 6])
    assert [os.path.basename(p) for p in unseen_files(spark, os.path.join(scratch, "in"), location)] == ["c.json"]
    second = {r.feed_file: r.rows for r in append_new_json_files(spark, os.path.join(scratch, "in"), location).collect()}
    assert second == {"c.json": 3}
    landed = appended_landing(spark, location)
    assert landed.count() == 6
    assert {r.order_id for r in landed.collect()} == {f"O-{i}" for i in range(1, 7)}


def test_append_survives_stop_before_commit(spark, small_dir, scratch):
    from ordermart.plans.incremental import append_new_order_files, appended_landing
    from ordermart.sources.tables import read_table

    orders = read_table(spark, small_dir, "order_lines")
    files = sorted(r.feed_file for r in orders.select("feed_file").distinct().collect())
    early = orders.where(orders.feed_file.isin(files[: len(files) // 2]))
    location = os.path.join(scratch, "landing")
    append_new_order_files(spark, early, location)
    # a run that wrote its rows but stopped before recording its files
    spark.range(5).write.parquet(os.path.join(location, "bronze_orders_landing", "run-stopped"))
    second = append_new_order_files(spark, orders, location).collect()
    assert {r.feed_file for r in second} == set(files[len(files) // 2:])
    assert append_new_order_files(spark, orders, location).count() == 0
    landed = appended_landing(spark, location)
    assert landed.count() == orders.count()
    assert sorted(map(tuple, landed.select("row_id", "feed_file").collect())) == \
        sorted(map(tuple, orders.select("row_id", "feed_file").collect()))


def test_inspect_through_catalog(spark, scratch):
    mart = Mart(spark, scratch, schema="mart_test_inspect")
    mart.write("t", spark.range(4))
    assert mart.inspect("t", count_only=True).first().n == 4
    assert sorted(r.id for r in mart.inspect("t").collect()) == [0, 1, 2, 3]


def test_exported_reports_keep_order_and_nulls(spark, small_dir, scratch):
    import csv
    import glob

    from ordermart.operators import reports
    from ordermart.plans.exports import export_reports

    m = MartFrames.from_folder(spark, small_dir)
    wanted = {"profit_by_customer": reports.profit_by_customer(m.fact, m.dim_customers),
              "order_years": reports.order_years(m.fact)}
    counts = {r.report: r.rows for r in export_reports(spark, wanted, os.path.join(scratch, "out")).collect()}
    for name, df in wanted.items():
        rows = []
        for part in sorted(glob.glob(os.path.join(scratch, "out", name, "part-*.csv"))):
            with open(part, newline="") as f:
                reader = csv.reader(f)
                assert next(reader) == df.columns
                rows.extend(reader)
        expected = [["" if v is None else str(v) for v in r] for r in df.collect()]
        assert rows == expected
        assert counts[name] == len(expected)


def test_command_line_runs_a_job(spark, small_dir, scratch, capsys):
    from ordermart.__main__ import job_names, main

    assert {"profit_by_year", "refresh_sales_mart", "run_quality_suite"} <= set(job_names())
    out = os.path.join(scratch, "result")
    assert main(["profit_by_year", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
    assert main(["order_years", small_dir, "--show", "3"]) == 0
    assert "year" in capsys.readouterr().out


def test_lines_take_customer_columns_last(spark, small_dir):
    """Lines are exchanged by product before they carry the many customer columns."""
    m = MartFrames.from_folder(spark, small_dir)
    for fact in (m.fact, fact_orders(m.typed_orders, m.dim_customers, m.dim_contacts, m.dim_products)):
        plan = fact._jdf.queryExecution().optimizedPlan().toString()
        keys = [line.split("Join LeftOuter, ")[1] for line in plan.splitlines() if "Join LeftOuter, " in line]
        assert "product_id" in keys[-1] and all("customer_id" in key for key in keys[:-1])
