"""Returns and cancellations set against the order lines they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.operators import with_mart_tables
from ordermart.operators.landing import land_orders
from ordermart.operators.model import type_order_lines
from ordermart.operators.profiling import dedup_order_feed


def _amount(column: str) -> F.Column:
    """Exact sum of two-place amounts; NULL counts as 0."""
    return F.sum(F.coalesce(money(column), F.lit(0)))


def refunds_per_line(order_returns: DataFrame) -> DataFrame:
    """(row_id, notices, refunds): every notice once, as first received."""
    first = order_returns.groupBy("return_id").agg(F.min(F.struct("landed_at", "feed_file", "row_id", "refund")).alias("n"))
    return first.select("n.row_id", "n.refund").groupBy("row_id").agg(F.count("*").alias("notices"), _amount("refund").alias("refunds"))


def net_sales_after_returns(order_lines: DataFrame, products: DataFrame, order_returns: DataFrame) -> DataFrame:
    """Per category of known products: lines, lines with a notice, sales,
    refunds, sales less refunds and the share of lines with a notice. Each
    order record counts once, however often it was sent."""
    lines = type_order_lines(land_orders(dedup_order_feed(order_lines))).select("row_id", "product_id", "price")
    lines = lines.join(refunds_per_line(order_returns), "row_id", "left")
    per_product = lines.groupBy("product_id").agg(
        F.count("*").alias("lines"), F.count("notices").alias("returned_lines"), _amount("price").alias("sales"),
        F.sum(F.coalesce("refunds", F.lit(0))).alias("refunds"))
    out = per_product.join(products.select("product_id", "category"), "product_id").groupBy("category").agg(
        *[F.sum(c).alias(c) for c in ("lines", "returned_lines", "sales", "refunds")])
    return out.select(
        "category", "lines", "returned_lines", F.col("sales").cast("double"), F.col("refunds").cast("double"),
        (F.col("sales") - F.col("refunds")).cast("double").alias("net_sales"),
        (F.col("returned_lines") / F.col("lines")).alias("return_rate"))


def reconcile_refunds(order_lines: DataFrame, order_returns: DataFrame) -> DataFrame:
    """Refunds for lines that don't exist (``no_line``, also for a NULL line
    number) or above the line's price in total (``over_refunded``)."""
    lines = dedup_order_feed(order_lines).select("row_id", money("price").alias("price"), F.lit(True).alias("found"))
    j = refunds_per_line(order_returns).join(lines, "row_id", "left")
    problem = F.when(F.col("found").isNull(), "no_line").when(F.col("refunds") > F.col("price"), "over_refunded")
    return j.select("row_id", problem.alias("problem"), "notices", F.col("refunds").cast("double"), F.col("price").cast("double")).where(
        F.col("problem").isNotNull())


# DuckDB statements of both reports over the raw tables.
_NOTICES_SQL = """
, first_lines AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY landed_at, feed_file) = 1),
first_notices AS (SELECT * FROM order_returns QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY landed_at, feed_file) = 1),
per_line AS (SELECT row_id, count(*) AS notices, sum(coalesce(round(refund::DECIMAL(28,6), 2), 0)) AS refunds
             FROM first_notices GROUP BY 1)
"""

RECONCILE_REFUNDS_SQL = with_mart_tables(_NOTICES_SQL + """
SELECT r.row_id, CASE WHEN l.row_id IS NULL THEN 'no_line' ELSE 'over_refunded' END AS problem, notices,
       refunds::DOUBLE AS refunds, round(price::DECIMAL(28,6), 2)::DOUBLE AS price
FROM per_line r LEFT JOIN first_lines l ON r.row_id = l.row_id
WHERE l.row_id IS NULL OR refunds > round(price::DECIMAL(28,6), 2)
""")

NET_SALES_AFTER_RETURNS_SQL = with_mart_tables(_NOTICES_SQL + """
, j AS (SELECT d.category, round(l.price::DECIMAL(28,6), 2) AS price, r.notices, r.refunds
        FROM first_lines l JOIN dim_products_details d ON trim(l.product_id, ' ') = d.product_id
        LEFT JOIN per_line r ON l.row_id = r.row_id WHERE l.customer_id IS NOT NULL)
SELECT category, count(*) AS lines, count(notices) AS returned_lines, sum(coalesce(price, 0))::DOUBLE AS sales,
       sum(coalesce(refunds, 0))::DOUBLE AS refunds, (sum(coalesce(price, 0)) - sum(coalesce(refunds, 0)))::DOUBLE AS net_sales,
       count(notices) / count(*) AS return_rate
FROM j GROUP BY 1
""")
