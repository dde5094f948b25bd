"""Profit reports over the order-line fact.

Money totals are exact decimal sums of two-place line amounts rounded half
away from zero to two places (``money_total``), so results do not depend on
partitioning. Every report is one aggregation with a map-side partial
aggregate; sorted reports add one range exchange over the (small) result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import money, money_total
from ordermart.functions.ranking import running_total
from ordermart.functions.storage import stored
from ordermart.operators import with_mart_tables
from ordermart.operators.landing import land_orders
from ordermart.operators.model import type_order_lines
from ordermart.operators.profiling import dedup_order_feed

# Product categories the pivot report turns into columns, in column order.
DEFAULT_PIVOT_CATEGORIES = ["Furniture", "Technology", "Stationery", "Appliances"]


def _year():
    return F.year("order_date").alias("year")


def key_totals(fact: DataFrame, *keys) -> DataFrame:
    """Lines, loss-making lines and exact profit per key. Reports sum the
    lines of each product or customer before they join a dimension, so one
    with a large share of all lines reaches the join as a single row."""
    return fact.groupBy(*keys).agg(
        F.count("*").alias("lines"), F.count_if(F.col("profit") < 0).alias("loss_lines"), F.sum(money("profit")).alias("profit"))


def total_of_keys() -> F.Column:
    """Aggregate: ``money_total`` over sums of ``key_totals``."""
    return F.round(F.sum("profit"), 2).cast("double").alias("total_profit")


def with_known_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of ``fact`` whose customer_id is a key of the customer dimension.

    An inner join, as Spark moves a semi join below the grouping that made
    ``fact``, where one customer's lines would all meet in one task."""
    return fact.join(customers.select("customer_id").distinct(), "customer_id")


def profit_by_year(fact: DataFrame) -> DataFrame:
    """Total profit per order year over every fact line (unknown customers and products included); the
    NULL year holds lines without a valid order date. Ordered by year, NULL first."""
    return (fact.groupBy(_year()).agg(money_total("profit").alias("total_profit"))
            .orderBy(F.asc_nulls_first("year")))


def profit_by_year_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total profit per order year and product category, over lines whose product is in the product
    dimension (category taken from it). Ordered by year, then category, NULLs first."""
    return (_known_product_totals(fact, products).groupBy("year", "category").agg(total_of_keys())
            .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("category")))


def profit_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers ranked by total profit, highest first, over lines whose customer is in the customer
    dimension; every customer is returned."""
    known = key_totals(fact, "customer_id").join(customers.select("customer_id", "customer_name"), "customer_id")
    return known.select("customer_id", "customer_name", F.round("profit", 2).cast("double").alias("total_profit")).orderBy(
        F.desc_nulls_last("total_profit"))


def profit_by_customer_year(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Total profit per known customer and order year, ordered by customer id, name and year."""
    known = key_totals(fact, "customer_id", _year()).join(customers.select("customer_id", "customer_name"), "customer_id")
    return known.select("customer_id", "customer_name", "year", F.round("profit", 2).cast("double").alias("total_profit")).orderBy(
        F.asc_nulls_first("customer_id"), F.asc_nulls_first("customer_name"), F.asc_nulls_first("year"))


def order_years(fact: DataFrame) -> DataFrame:
    """The distinct order years of the fact, NULL first; the same years as the yearly report."""
    return fact.select(_year()).distinct().orderBy(F.asc_nulls_first("year"))


def profit_by_year_from_summary(summary: DataFrame) -> DataFrame:
    """The yearly total re-aggregated from the stored summary: equals ``profit_by_year`` row for row."""
    return (summary.groupBy("year").agg(money_total("total_profit").alias("total_profit"))
            .orderBy(F.asc_nulls_first("year")))


def orders_missing_phone(fact: DataFrame) -> DataFrame:
    """Fact lines whose customer has no usable phone: NULL (no contact row, or none given) or empty (no
    digits)."""
    return fact.where(F.col("phone").isNull() | (F.col("phone") == ""))


def summary_for_customer(summary: DataFrame, customer_id: str) -> DataFrame:
    """Summary rows of one customer id, compared exactly (the id is not trimmed)."""
    return summary.where(F.col("customer_id") == F.lit(customer_id))


def profit_by_segment_region(fact: DataFrame) -> DataFrame:
    """Lines, distinct orders, sales and profit per customer segment and region as copied into the
    fact; unknown customers form the (NULL, NULL) group."""
    return fact.groupBy("segment", "region").agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        money_total("price").alias("total_price"),
        money_total("profit").alias("total_profit"),
    )


def profit_by_ship_mode_year(fact: DataFrame) -> DataFrame:
    """Lines and profit per ship mode (case kept) and order year."""
    return fact.groupBy("ship_mode", _year()).agg(
        F.count("*").alias("lines"), money_total("profit").alias("total_profit"))


def profit_by_discount_band(fact: DataFrame) -> DataFrame:
    """Lines, loss-making lines, sales and profit per exact discount value, to show how discount drives
    losses."""
    return fact.groupBy("discount").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
        money_total("price").alias("total_price"),
        money_total("profit").alias("total_profit"),
    )


def monthly_profit_by_category(fact: DataFrame) -> DataFrame:
    """Lines and profit per order month (first day) and category, for trend charts."""
    dated = fact.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.trunc("order_date", "month").alias("month"), "category").agg(
        F.count("*").alias("lines"), money_total("profit").alias("total_profit"))


def _known_product_totals(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly totals of known products with the dimension's category columns."""
    return key_totals(fact, "product_id", _year()).join(
        products.select("product_id", "category", "sub_category"), "product_id")


def profit_rollup_year_category_subcategory(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Detail rows plus (year, category), (year) and grand-total subtotals in
    one ``rollup`` aggregation; ``level`` separates subtotal rows from NULL
    data groups."""
    return _known_product_totals(fact, products).rollup("year", "category", "sub_category").agg(
        (F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("level"), total_of_keys()).select("level", "year", "category", "sub_category", "total_profit")


def profit_pivot_category_by_year(fact: DataFrame, products: DataFrame,
                                  categories: list[str] | None = None) -> DataFrame:
    """One row per year, one column per listed category. With the values
    given, the pivot is a single aggregation and needs no distinct pass."""
    categories = list(categories or DEFAULT_PIVOT_CATEGORIES)
    return _known_product_totals(fact, products).groupBy("year").pivot("category", categories).agg(total_of_keys())


def ranked_totals(totals: DataFrame, partition: list[str], limit: int) -> DataFrame:
    """Keep entries whose rank (1 + entries of the partition with a strictly
    greater total) is at most ``limit``; NULL totals are not ranked. The
    rank filter lets Spark insert a partial group limit before the shuffle,
    so each partition's candidates are cut to the top entries map-side."""
    w = Window.partitionBy(*partition).orderBy(F.desc("total_profit"))
    ranked = totals.where(F.col("total_profit").isNotNull()).withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= limit)


def top_customers_per_year(fact: DataFrame, customers: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` most profitable known customers of each order year; ties share a rank, so more may
    be returned."""
    known = key_totals(fact.where(F.col("order_date").isNotNull()), "customer_id", _year()).join(
        customers.select("customer_id", "customer_name"), "customer_id")
    totals = known.withColumn("total_profit", F.round("profit", 2).cast("double"))
    return ranked_totals(totals, ["year"], limit).select(
        "year", "customer_id", "customer_name", "total_profit", F.col("rank").cast("int"))


def top_products_per_category(fact: DataFrame, products: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` most profitable products of each dimension category; ties share a rank."""
    known = key_totals(fact, "product_id").join(products.select("product_id", "category", "product_name"), "product_id")
    totals = known.withColumn("total_profit", F.round("profit", 2).cast("double"))
    return ranked_totals(totals, ["category"], limit).select(
        "category", "product_id", "product_name", "total_profit", F.col("rank").cast("int"))


def loss_making_subcategories_by_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """(year, category, sub-category) groups of known products whose total profit is negative, with
    their line and loss-line counts."""
    return _known_product_totals(fact, products).groupBy("year", "category", "sub_category").agg(
        F.sum("lines").alias("lines"), F.sum("loss_lines").alias("loss_lines"), total_of_keys()).where(F.col("total_profit") < 0)


def year_over_year_category_profit(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's yearly total beside the total of the year before,
    joined on year - 1 so a missing year gives NULL, not the last present."""
    dated = _known_product_totals(fact.where(F.col("order_date").isNotNull()), products)
    totals = dated.groupBy("category", "year").agg(total_of_keys())
    prev = totals.select(
        F.col("category").alias("p_category"),
        (F.col("year") + 1).alias("p_year"),
        F.col("total_profit").alias("prev_profit"),
    )
    joined = totals.join(
        prev, F.col("category").eqNullSafe(F.col("p_category")) & (F.col("year") == F.col("p_year")), "left")
    change = F.when(F.col("prev_profit").isNotNull() & (F.col("prev_profit") != 0),
                    (F.col("total_profit") - F.col("prev_profit")) / F.abs(F.col("prev_profit")) * 100)
    return joined.select("category", "year", "total_profit", "prev_profit", change.alias("change_pct"))


def running_profit_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Daily profit per known customer and its running total. The window is
    over one row per (customer, day), so a customer's partition is bounded
    by the number of calendar days, not by its line count."""
    days = fact.where(F.col("order_date").isNotNull()).groupBy("customer_id", "order_date").agg(F.sum(money("profit")).alias("day"))
    days = days.join(customers.select("customer_id"), "customer_id", "left_semi")
    w = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "customer_id", "order_date",
        F.col("day").cast("double").alias("day_profit"),
        F.sum(F.coalesce(F.col("day"), F.lit(0).cast("decimal(38,2)"))).over(w).cast("double").alias("running_profit"),
    )


# Independent DuckDB statements of the standard reports over the raw feeds.
_M = "round(sum(round({c}::DECIMAL(28,6), 2)), 2)::DOUBLE"

PROFIT_BY_YEAR_SQL = with_mart_tables(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, {_M.format(c='profit')} AS total_profit
FROM fact_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
""")

PROFIT_BY_YEAR_CATEGORY_SQL = with_mart_tables(f"""
SELECT CAST(year(f.order_date) AS INTEGER) AS year, p.category, {_M.format(c='f.profit')} AS total_profit
FROM fact_orders f JOIN dim_products_details p ON f.product_id = p.product_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
""")

PROFIT_BY_CUSTOMER_SQL = with_mart_tables(f"""
SELECT f.customer_id, c.customer_name, {_M.format(c='f.profit')} AS total_profit
FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY 1, 2 ORDER BY 3 DESC NULLS LAST
""")

PROFIT_BY_CUSTOMER_YEAR_SQL = with_mart_tables(f"""
SELECT f.customer_id, c.customer_name, CAST(year(f.order_date) AS INTEGER) AS year,
       {_M.format(c='f.profit')} AS total_profit
FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
""")

ORDER_YEARS_SQL = with_mart_tables("""
SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS year FROM fact_orders ORDER BY 1 NULLS FIRST
""")

PROFIT_BY_YEAR_FROM_SUMMARY_SQL = with_mart_tables(f"""
SELECT year, {_M.format(c='total_profit')} AS total_profit
FROM fact_profit_summary GROUP BY 1 ORDER BY 1 NULLS FIRST
""")

ORDERS_MISSING_PHONE_SQL = with_mart_tables("""
SELECT * FROM fact_orders WHERE phone IS NULL OR phone = ''
""")

PROFIT_BY_SEGMENT_REGION_SQL = with_mart_tables(f"""
SELECT segment, region, count(*) AS lines, count(DISTINCT order_id) AS orders,
       {_M.format(c='price')} AS total_price, {_M.format(c='profit')} AS total_profit
FROM fact_orders GROUP BY 1, 2
""")

PROFIT_BY_SHIP_MODE_YEAR_SQL = with_mart_tables(f"""
SELECT ship_mode, CAST(year(order_date) AS INTEGER) AS year, count(*) AS lines,
       {_M.format(c='profit')} AS total_profit
FROM fact_orders GROUP BY 1, 2
""")

PROFIT_BY_DISCOUNT_BAND_SQL = with_mart_tables(f"""
SELECT discount, count(*) AS lines, count(*) FILTER (WHERE profit < 0) AS loss_lines,
       {_M.format(c='price')} AS total_price, {_M.format(c='profit')} AS total_profit
FROM fact_orders GROUP BY 1
""")

MONTHLY_PROFIT_BY_CATEGORY_SQL = with_mart_tables(f"""
SELECT date_trunc('month', order_date)::DATE AS month, category, count(*) AS lines,
       {_M.format(c='profit')} AS total_profit
FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
""")

LOSS_MAKING_SUBCATEGORIES_BY_YEAR_SQL = with_mart_tables(f"""
SELECT CAST(year(f.order_date) AS INTEGER) AS year, p.category, p.sub_category, count(*) AS lines,
       count(*) FILTER (WHERE f.profit < 0) AS loss_lines, {_M.format(c='f.profit')} AS total_profit
FROM fact_orders f JOIN dim_products_details p ON f.product_id = p.product_id
GROUP BY 1, 2, 3 HAVING {_M.format(c='f.profit')} < 0
""")

PROFIT_ROLLUP_YEAR_CATEGORY_SUBCATEGORY_SQL = with_mart_tables(f"""
SELECT CAST(3 - (grouping(year(f.order_date)) + grouping(p.category) + grouping(p.sub_category)) AS INTEGER) AS level,
       CAST(year(f.order_date) AS INTEGER) AS year, p.category, p.sub_category,
       {_M.format(c='f.profit')} AS total_profit
FROM fact_orders f JOIN dim_products_details p ON f.product_id = p.product_id
GROUP BY ROLLUP (year(f.order_date), p.category, p.sub_category)
""")

TOP_CUSTOMERS_PER_YEAR_SQL = with_mart_tables(f"""
SELECT * FROM (
    SELECT year, customer_id, customer_name, total_profit,
           CAST(rank() OVER (PARTITION BY year ORDER BY total_profit DESC) AS INTEGER) AS rank
    FROM (
        SELECT CAST(year(f.order_date) AS INTEGER) AS year, f.customer_id, c.customer_name,
               {_M.format(c='f.profit')} AS total_profit
        FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
        WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3
    ) WHERE total_profit IS NOT NULL
) WHERE rank <= 10
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_mart_tables(f"""
SELECT * FROM (
    SELECT category, product_id, product_name, total_profit,
           CAST(rank() OVER (PARTITION BY category ORDER BY total_profit DESC) AS INTEGER) AS rank
    FROM (
        SELECT p.category, f.product_id, p.product_name, {_M.format(c='f.profit')} AS total_profit
        FROM fact_orders f JOIN dim_products_details p ON f.product_id = p.product_id
        GROUP BY 1, 2, 3
    ) WHERE total_profit IS NOT NULL
) WHERE rank <= 5
""")

YEAR_OVER_YEAR_CATEGORY_PROFIT_SQL = with_mart_tables(f"""
, t AS (
    SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS year, {_M.format(c='f.profit')} AS total_profit
    FROM fact_orders f JOIN dim_products_details p ON f.product_id = p.product_id
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT t.category, t.year, t.total_profit, q.total_profit AS prev_profit,
       CASE WHEN q.total_profit <> 0 THEN (t.total_profit - q.total_profit) / abs(q.total_profit) * 100 END AS change_pct
FROM t LEFT JOIN t q ON t.category IS NOT DISTINCT FROM q.category AND q.year = t.year - 1
""")

WRITE_FACT_PARTITIONED_BY_MONTH_SQL = with_mart_tables("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, count(*) AS n
FROM fact_orders GROUP BY 1, 2
""")

EXPORT_REPORT_FILES_SQL = with_mart_tables("""
SELECT 'profit_by_year' AS report, count(DISTINCT year(order_date)) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) AS rows
FROM fact_orders
UNION ALL
SELECT 'profit_by_year_category', count(*) FROM (
    SELECT DISTINCT year(f.order_date), p.category FROM fact_orders f JOIN dim_products_details p USING (product_id))
UNION ALL
SELECT 'profit_by_customer', count(*) FROM (
    SELECT DISTINCT f.customer_id, c.customer_name FROM fact_orders f JOIN dim_customers c USING (customer_id))
UNION ALL
SELECT 'profit_by_customer_year', count(*) FROM (
    SELECT DISTINCT f.customer_id, c.customer_name, year(f.order_date)
    FROM fact_orders f JOIN dim_customers c USING (customer_id))
UNION ALL
SELECT 'order_years', count(DISTINCT year(order_date)) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END)
FROM fact_orders
""")

PROFIT_PIVOT_CATEGORY_BY_YEAR_SQL = with_mart_tables(f"""
SELECT CAST(year(f.order_date) AS INTEGER) AS year,
       {", ".join(f"round(sum(round(f.profit::DECIMAL(28,6), 2)) FILTER (WHERE p.category = '{c}'), 2)::DOUBLE AS {c}"
                  for c in DEFAULT_PIVOT_CATEGORIES)}
FROM fact_orders f JOIN dim_products_details p ON f.product_id = p.product_id
GROUP BY 1
""")

RUNNING_PROFIT_BY_CUSTOMER_SQL = with_mart_tables("""
, d AS (
    SELECT f.customer_id, f.order_date, sum(round(f.profit::DECIMAL(28,6), 2)) AS day
    FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, order_date, day::DOUBLE AS day_profit,
       sum(coalesce(day, 0)) OVER (PARTITION BY customer_id ORDER BY order_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS running_profit
FROM d
""")

SUMMARY_FOR_CUSTOMER_SQL = with_mart_tables("""
SELECT * FROM fact_profit_summary WHERE customer_id = (SELECT min(customer_id) FROM dim_customers)
""")


def profit_margin_by_subcategory_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, profit and margin (profit / sales) per order year, category and
    sub-category of known products; margin is NULL when sales are 0 or NULL."""
    lines = fact.select("product_id", "order_date", "price", "profit").join(
        products.select("product_id", "category", "sub_category"), "product_id")
    out = lines.groupBy(_year(), "category", "sub_category").agg(
        F.count("*").alias("lines"),
        money_total("price").alias("total_price"),
        money_total("profit").alias("total_profit"),
    )
    margin = F.when(F.col("total_price") != 0, F.col("total_profit") / F.col("total_price"))
    return out.withColumn("margin", margin)


def weekly_profit_by_ship_mode(fact: DataFrame) -> DataFrame:
    """Lines and profit per order week (starting Monday) and ship mode."""
    dated = fact.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.date_trunc("week", "order_date").cast("date").alias("week"), "ship_mode").agg(
        F.count("*").alias("lines"), money_total("profit").alias("total_profit"))


PROFIT_MARGIN_BY_SUBCATEGORY_YEAR_SQL = with_mart_tables(f"""
SELECT CAST(year(f.order_date) AS INTEGER) AS year, p.category, p.sub_category, count(*) AS lines,
       {_M.format(c='f.price')} AS total_price, {_M.format(c='f.profit')} AS total_profit,
       CASE WHEN {_M.format(c='f.price')} <> 0 THEN {_M.format(c='f.profit')} / {_M.format(c='f.price')} END AS margin
FROM fact_orders f JOIN dim_products_details p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
""")

WEEKLY_PROFIT_BY_SHIP_MODE_SQL = with_mart_tables(f"""
SELECT date_trunc('week', order_date)::DATE AS week, ship_mode, count(*) AS lines,
       {_M.format(c='profit')} AS total_profit
FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
""")


def product_abc_classes(typed: DataFrame, products: DataFrame) -> DataFrame:
    """Known products by falling sales: sales, position, running sales, and
    class A while the products before one have less than 80 per cent of all
    sales, B below 95 per cent, else C. Equal sales rank by product_id."""
    sales = typed.groupBy("product_id").agg(F.sum(F.coalesce(money("price"), F.lit(0))).alias("sales"))
    known = stored(sales.join(products.select("product_id"), "product_id", "left_semi"))
    total = known.agg(F.sum("sales")).first()[0] or 0
    ranked = running_total(known, [F.desc("sales"), F.asc("product_id")], "sales")
    before = (F.col("running") - F.col("sales")) * 100
    share = F.when(before < F.lit(total * 80), "A").when(before < F.lit(total * 95), "B").otherwise("C")
    return ranked.select("product_id", F.col("sales").cast("double"), F.col("position").cast("bigint"),
                         F.col("running").cast("double").alias("running_sales"), share.alias("class"))


def monthly_profit_restatements(order_lines: DataFrame) -> DataFrame:
    """Per order month and month of landing: lines and profit that arrived
    then, and the order month's profit as known at the end of it."""
    typed = type_order_lines(land_orders(dedup_order_feed(order_lines)), carry=("landed_at",)).where(F.col("order_date").isNotNull())
    landed = F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone()))
    arrived = typed.groupBy(F.trunc("order_date", "month").alias("month"), F.trunc(landed, "month").alias("landed_month")).agg(
        F.count("*").alias("new_lines"), F.sum(F.coalesce(money("profit"), F.lit(0))).alias("new_profit"))
    upto = Window.partitionBy("month").orderBy("landed_month")
    return arrived.select("month", "landed_month", "new_lines", F.col("new_profit").cast("double"),
                          F.sum("new_profit").over(upto).cast("double").alias("known_profit"))


PRODUCT_ABC_CLASSES_SQL = with_mart_tables("""
SELECT product_id, sales::DOUBLE AS sales, position, running::DOUBLE AS running_sales,
       CASE WHEN (running - sales) * 100 < total * 80 THEN 'A' WHEN (running - sales) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM (SELECT *, row_number() OVER w AS position, sum(sales) OVER (w ROWS UNBOUNDED PRECEDING) AS running, sum(sales) OVER () AS total
      FROM (SELECT product_id, sum(coalesce(round(price::DECIMAL(28,6), 2)::DECIMAL(28,2), 0))::DECIMAL(28,2) AS sales FROM fact_orders
            WHERE product_id IN (SELECT product_id FROM dim_products_details) GROUP BY 1)
      WINDOW w AS (ORDER BY sales DESC, product_id))
""")
