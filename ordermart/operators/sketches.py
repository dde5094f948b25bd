"""Approximate and sampled reports with stated error bounds.

These answer at a fixed memory cost per task: HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for percentiles, a frequent-items sketch
for common products, Bernoulli sampling for exploration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators import with_mart_tables


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per order month by HyperLogLog++ (relative
    standard deviation ``rsd``; 0.01 keeps estimates well inside 5%)."""
    dated = fact.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("est_customers"))


def approx_profit_percentiles_by_subcategory(fact: DataFrame, products: DataFrame,
                                             accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line profit per (category,
    sub-category); rank error at most n / ``accuracy``."""
    lines = fact.select("product_id", "profit").where(F.col("profit").isNotNull()).join(
        products.select("product_id", "category", "sub_category"), "product_id")
    q = F.percentile_approx("profit", [0.5, 0.9, 0.99], accuracy)
    out = lines.groupBy("category", "sub_category").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("category", "sub_category", "n",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def frequent_products_sketch(fact: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products in more than ``support`` of all lines with their estimated
    line counts, from one frequent-items sketch of ``tracked`` entries. An
    estimate is never too low and too high by at most 3.5 / ``tracked`` of
    all lines, so no frequent product is missed."""
    items = fact.select("product_id").where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    top = F.call_function("approx_top_k", F.col("product_id"), F.lit(math.ceil(1 / support)), F.lit(tracked))
    found = items.agg(F.count("*").alias("n"), top.alias("top")).select("n", F.explode("top").alias("t"))
    return found.where(F.col("t.count") > support * F.col("n")).select(
        F.col("t.item").alias("product_id"), F.col("t.count").alias("est_lines"))


def sample_lines(order_lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each order record kept independently with probability ``fraction``,
    so every category is sampled at the same rate. The choice hashes the
    seed with the record's file and place in it: one seed gives one sample,
    whatever the partitioning, and the rest is dropped before any join."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return order_lines.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


FREQUENT_PRODUCTS_SKETCH_SQL = with_mart_tables("""
, i AS (SELECT product_id FROM fact_orders WHERE product_id IS NOT NULL AND product_id <> '')
SELECT product_id, count(*) AS est_lines FROM i GROUP BY 1 HAVING count(*) > 0.01 * (SELECT count(*) FROM i)
""")
