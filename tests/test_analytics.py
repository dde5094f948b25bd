"""Approximate, sampled, ranked and learned outputs checked against brute
force or against their stated error bounds."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordermart.functions.ranking import count_strictly_before
from ordermart import jobs
from ordermart.operators import customers, modeling, sketches
from ordermart.plans.frames import MartFrames
from ordermart.operators.reports import with_known_customers


@pytest.fixture(scope="module")
def mart(spark, medium_dir):
    return MartFrames.from_folder(spark, medium_dir)


def test_count_strictly_before_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, 1.0, 2.0, 2.0, 3.5, float(rnd.randint(0, 40))]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v double")
    for desc in (True, False):
        out = count_strictly_before(df, ["g"], "v", descending=desc).collect()
        for r in out:
            if r.v is None:
                assert r.before is None
            else:
                same = [v for g, v in rows if g == r.g and v is not None]
                assert r.before == sum(1 for v in same if (v > r.v if desc else v < r.v))
    glob = count_strictly_before(df, [], "v", descending=False).collect()
    vals = [v for _, v in rows if v is not None]
    assert all(r.before == sum(1 for v in vals if v < r.v) for r in glob if r.v is not None)


def test_approx_distinct_within_five_percent(mart):
    est = {r.month: r.est_customers for r in sketches.approx_distinct_customers_by_month(mart.fact).collect()}
    exact = {r.month: r.n for r in mart.fact.where("order_date IS NOT NULL").groupBy(
        F.trunc("order_date", "month").alias("month")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_percentiles_within_rank_error(mart):
    out = sketches.approx_profit_percentiles_by_subcategory(mart.fact, mart.dim_products).collect()
    lines = mart.fact.select("product_id", "profit").where("profit IS NOT NULL").join(
        mart.dim_products.select("product_id", "sub_category"), "product_id")
    values = defaultdict(list)
    for r in lines.select("sub_category", "profit").collect():
        values[r[0]].append(r[1])
    for r in out:
        v = sorted(values[r.sub_category])
        n = len(v)
        assert n == r.n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_frequent_products_exact_on_candidates(mart):
    items = mart.fact.where("product_id IS NOT NULL AND product_id <> ''")
    n = items.count()
    exact = {r.product_id: r.c for r in items.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    got = {r.product_id: r.est_lines for r in sketches.frequent_products_sketch(mart.fact).collect()}
    assert {p for p, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(c >= 0.009 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


def test_sample_size_and_repeatability(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    a = sorted(map(tuple, jobs.stratified_order_sample(spark, small_dir, 0.05, seed=5).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = sorted(map(tuple, jobs.stratified_order_sample(spark, small_dir, 0.05, seed=5).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert a == b and a
    assert abs(sketches.sample_lines(lines, 0.05, 5).count() - 0.05 * lines.count()) <= 4 * math.sqrt(0.05 * lines.count()) + 2


def test_loss_classifier_auc(mart):
    scored = modeling.loss_line_classifier(mart.fact)
    n_2017 = mart.fact.where("order_date IS NOT NULL AND profit IS NOT NULL AND year(order_date) = 2017").count()
    assert scored.count() == n_2017
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_loss", labelCol="label").evaluate(
        scored.withColumn("label", F.col("loss").cast("double")))
    assert auc >= 0.85
    assert scored.where("p_loss < 0 OR p_loss > 1").count() == 0


def test_kmeans_assigns_every_customer(mart):
    out = modeling.customer_segments_kmeans(mart.fact, mart.dim_customers, k=4)
    known = mart.fact.join(mart.dim_customers.select("customer_id"), "customer_id", "left_semi")
    assert out.count() == known.select("customer_id").distinct().count()
    assert {r.segment for r in out.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_first_months_are_found_without_a_second_join(mart):
    found = customers.new_vs_returning_customers_by_month(mart.fact, mart.dim_customers)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_lines_are_grouped_before_known_customers_are_looked_up(mart):
    per_customer = mart.fact.groupBy("customer_id").agg(F.count("*").alias("n"))
    plan = with_known_customers(per_customer, mart.dim_customers)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan.split("Aggregate")[0]


def test_recommendations_exclude_bought_products(mart):
    recs = modeling.product_recommendations(mart.fact, mart.dim_customers, top_n=5)
    known = mart.fact.join(mart.dim_customers.select("customer_id"), "customer_id", "left_semi").where(
        "product_id IS NOT NULL AND product_id <> ''")
    bought = known.select("customer_id", "product_id").distinct()
    assert recs.join(bought, ["customer_id", "product_id"], "left_semi").count() == 0
    n_items = bought.select("product_id").distinct().count()
    per_customer = {r.customer_id: r.n for r in bought.groupBy("customer_id").agg(F.count("*").alias("n")).collect()}
    got = {r.customer_id: r["count"] for r in recs.groupBy("customer_id").count().collect()}
    assert got == {c: min(5, n_items - n) for c, n in per_customer.items() if n_items - n > 0}


def test_forecast_covers_next_months(mart):
    out = modeling.monthly_profit_forecast(mart.fact, mart.dim_products, horizon=3).collect()
    last = mart.fact.agg(F.max("order_date")).first()[0]
    cats = {r.category for r in mart.dim_products.select("category").distinct().collect()}
    assert {r.category for r in out} <= cats
    assert all(r.month > last for r in out)
    assert len(out) == 3 * len({r.category for r in out})


def test_identity_groups_match_union_find(spark, mart):
    contacts = mart.dim_contacts
    out = {r.customer_id: (r.group_id, r.group_size) for r in customers.customer_identity_groups(contacts).collect()}
    rows = contacts.collect()
    parent = {r.customer_id: r.customer_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(list)
    for r in rows:
        if r.email is not None and r.email.lower() != "":
            by_link["e" + r.email.lower()].append(r.customer_id)
        if r.phone is not None and len(r.phone) >= 10:
            by_link["p" + r.phone].append(r.customer_id)
    for ids in by_link.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    expected = {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    assert out == expected


def test_basket_pairs_with_large_orders_match_brute_force(spark):
    from itertools import combinations

    rnd = random.Random(9)
    rows = []
    for o in range(60):
        size = rnd.choice([1, 2, 3, 4, 30, 40]) if o % 10 else 45
        for p in rnd.sample(range(50), size):
            rows.append((f"O{o}", f"P{p:02d}"))
    rows += rows[:20]  # repeated lines count once per order
    fact = spark.createDataFrame(rows, "order_id string, product_id string")
    baskets = defaultdict(set)
    for o, p in rows:
        baskets[o].add(p)
    counts = defaultdict(int)
    for prods in baskets.values():
        for a, b in combinations(sorted(prods), 2):
            counts[(a, b)] += 1
    expected = {k: v for k, v in counts.items() if v >= 3}
    got = {(r.product_a, r.product_b): r.orders_together for r in customers.basket_product_pairs(fact, 3).collect()}
    assert got == expected


def test_kmeans_segments_reduce_within_cluster_spread(mart):
    import numpy as np

    out = modeling.customer_segments_kmeans(mart.fact, mart.dim_customers, k=4).toPandas()
    feats = out[["orders", "sales", "profit", "mean_discount"]].to_numpy(dtype=float)
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0)
    total = ((z - z.mean(axis=0)) ** 2).sum()
    within = sum(((z[out.segment == s] - z[out.segment == s].mean(axis=0)) ** 2).sum()
                 for s in out.segment.unique())
    assert within < 0.6 * total
    assert np.isfinite(within)


def test_forecast_beats_flat_history_on_held_out_months(spark, data_root):
    import os
    import statistics

    m = MartFrames.from_folder(spark, os.path.join(data_root, "sf0.1"))
    cut = F.lit("2017-07-01").cast("date")
    train = m.fact.where(F.col("order_date") < cut)
    forecast = {(r.category, r.month): r.forecast_profit
                for r in modeling.monthly_profit_forecast(train, m.dim_products, 6).collect()}
    known = m.fact.join(m.dim_products.select("product_id"), "product_id", "left_semi")
    month = F.trunc("order_date", "month")
    actual = {(r.category, r.month): r.p for r in known.where(F.col("order_date") >= cut).groupBy(
        "category", month.alias("month")).agg(F.sum("profit").alias("p")).collect()}
    flat = {r.category: r.p for r in known.where(F.col("order_date") < cut).groupBy("category").agg(
        (F.sum("profit") / F.count_distinct(month)).alias("p")).collect()}
    assert set(actual) <= set(forecast)
    model_error = statistics.mean(abs(forecast[k] - v) for k, v in actual.items())
    flat_error = statistics.mean(abs(flat[k[0]] - v) for k, v in actual.items())
    assert model_error < 0.75 * flat_error


def test_models_run_after_a_refresh_in_the_same_session(spark, small_dir, tmp_path):
    from ordermart.plans.frames import StoredFrames
    from ordermart.plans.mart import Mart, refresh_mart
    from ordermart.sources.tables import parquet_feeds

    mart = Mart(spark, str(tmp_path), schema="models_after_refresh")
    refresh_mart(spark, parquet_feeds(small_dir), mart)
    stored = StoredFrames(mart)
    assert modeling.loss_line_classifier(stored.fact).count() >= 0
    assert modeling.customer_segments_kmeans(stored.fact, stored.dim_customers, k=2).count() > 0


@pytest.mark.parametrize("fit", [
    lambda fact, customers: modeling.loss_line_classifier(fact),
    lambda fact, customers: modeling.customer_segments_kmeans(fact, customers, k=2)], ids=["loss_line_classifier", "customer_segments_kmeans"])
def test_models_derive_their_lines_once(spark, fit):
    """However many passes a fit makes over its rows, each line of the fact is computed once."""
    rows = [(f"o{i}", f"c{i % 7}", "p", dt.date(2016 + i % 2, 1, 1), "Standard", "a", "b", "s", "r", i % 4 / 10, i % 5, 10.0 + i, float(i % 3 - 1))
            for i in range(60)]
    fact = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, order_date date, ship_mode string, category string, "
                                       "sub_category string, segment string, region string, discount double, quantity int, price double, profit double")
    computed = spark.sparkContext.accumulator(0)

    def seen(order_id: str) -> str:
        computed.add(1)
        return order_id

    fact = fact.withColumn("order_id", F.udf(seen, "string")("order_id"))
    assert fit(fact, fact.select("customer_id").distinct()).count() > 0
    assert computed.value == len(rows)
