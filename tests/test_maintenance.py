"""Corrections to a stored mart, and the key, dependency and activity reports, against rebuilds and brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ordermart import jobs
from ordermart.operators import activity, keys
from ordermart.plans.mart import MART_TABLES, Mart, refresh_mart
from ordermart.sources.tables import parquet_feeds, read_table

TABLES = ["bronze_products_landing", "dim_products_details", "fact_orders", "fact_profit_summary"]


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def mart(spark, data_root, scratch):
    mart = Mart(spark, os.path.join(scratch, "mart"), schema="maintenance_test")
    refresh_mart(spark, parquet_feeds(os.path.join(data_root, "odd")), mart)
    return mart


class Stop(Exception):
    pass


def _stopped_at(monkeypatch, mart, table, job):
    """Run ``job`` until it is about to commit ``table``."""
    write = mart.write

    def stopping(name, *args, **options):
        if name == table:
            raise Stop
        return write(name, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(mart, "write", stopping)
        with pytest.raises(Stop):
            job()


def test_stored_checks_and_description_show_damage(spark, mart):
    good = {r.check: r.observed for r in jobs.check_stored_mart(spark, mart.location).collect()}
    assert len(good) == 8 and good["profit_reconciles"] >= 0
    mart.write("fact_orders", mart.table("fact_orders").limit(0))
    mart.write("bronze_customers_landing", mart.table("bronze_customers_landing").drop("city", "state"))
    found = {r.check: (r.passed, r.observed) for r in jobs.check_stored_mart(spark, mart.location).collect()}
    assert found["customers_columns"] == (False, 2) and not found["profit_reconciles"][0]
    spark.sql("USE default")
    rows = jobs.describe_stored_mart(spark, mart.location, "another_schema").collect()
    assert spark.catalog.currentDatabase() == "default"
    described = {(r.table, r.column): (r.type, r.rows, r.filled) for r in rows}
    assert len(described) == sum(len(mart.table(t).columns) for t, _ in MART_TABLES)
    assert described["fact_orders", "quantity"] == ("int", 0, 0)
    phone = mart.table("dim_customers_contact")
    assert described["dim_customers_contact", "phone"] == ("string", phone.count(), phone.where("phone <> ''").count())
    with pytest.raises(KeyError, match="bronze_orders_landing"):
        jobs.check_stored_mart(spark, mart.location + "-none")


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_keys_within_one_edit_equal_all_comparisons(spark):
    rng = random.Random(2)
    texts = {"".join(rng.choice("aAbé𝄞\t ") for _ in range(rng.randrange(0, 6))) for _ in range(120)}
    known = {"".join(rng.choice("aBbé𝄞 ") for _ in range(rng.randrange(1, 6))) for _ in range(120)}
    found = keys.keys_within_one_edit(spark.createDataFrame([(t,) for t in texts], "k string"), spark.createDataFrame([(t,) for t in known], "d string"), "k", "d")
    plain = str.maketrans("AB", "ab")
    expected = {(a, b, _edits(a.translate(plain), b.translate(plain))) for a in texts for b in known}
    assert _rows(found) == Counter(x for x in expected if x[2] <= 1)


def test_dependencies_equal_all_subsets(spark):
    rng = random.Random(4)
    rows = [(i, i % 7, (i % 7) // 2, rng.choice([None, "x"]), rng.randrange(3)) for i in range(60)]
    rows += [(1, 5, 0, None, 1), (2, None, None, None, None)] * 2
    names = ["a", "b", "c", "d", "e"]
    expected = {}
    for size in range(5):
        for x in combinations(range(5), size):
            for a in set(range(5)) - set(x):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in x)][r[a]] += 1
                broken = len(rows) - sum(max(c.values()) for c in groups.values())
                if broken <= 0.05 * len(rows) and not any(b == a and set(y) < set(x) for y, b in expected):
                    expected[x, a] = broken
    df = spark.createDataFrame(rows, "a int, b int, c int, d string, e int")
    assert _rows(keys.column_dependencies(df, names, 0.05)) == Counter((",".join(names[i] for i in x), names[a], v) for (x, a), v in expected.items())
    assert keys.column_dependencies(df.limit(0), names).isEmpty()


def test_active_customers_are_within_the_error(spark, small_dir):
    typed = read_table(spark, small_dir, "order_lines").transform(jobs.landing.land_orders).transform(jobs.model.type_order_lines).where("order_date IS NOT NULL")
    seen = defaultdict(set)
    for r in typed.select("order_date", "customer_id").distinct().collect():
        seen[r[0]].add(r[1])
    found = activity.rolling_active_customers(activity.daily_customer_sketches(typed)).collect()
    assert {r.day for r in found} == set(seen)
    for r in found[::7]:
        for days in (7, 30, 365):
            exact = len(set().union(*(seen.get(r.day - dt.timedelta(i), set()) for i in range(days))))
            assert abs(r[f"active_{days}d"] - exact) <= max(1, 0.05 * exact)


def test_restatements_add_up(spark, small_dir):
    rows = jobs.monthly_profit_restatements(spark, small_dir).orderBy("month", "landed_month").collect()
    known = defaultdict(float)
    for r in rows:
        known[r.month] += r.new_profit
        assert abs(known[r.month] - r.known_profit) < 0.005


def test_a_frequent_customer_is_split_in_the_fact(spark, small_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        fact = jobs.MartFrames.from_folder(spark, small_dir).with_stored_dimensions().fact
        fact.write.format("noop").mode("overwrite").save()
        fact.collect()
        assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
