"""Customer and order analytics over the fact.

Per-customer work is grouped by customer first (partial aggregation
combines a wholesale customer's lines map-side), and windows only ever run
over per-customer day or month rows, never over raw lines. Global rankings
use ``count_strictly_before`` instead of a single-partition window.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import money_total
from ordermart.functions.graph import connected_components
from ordermart.functions.ranking import attach_ranks, count_strictly_before, ranked_histogram
from ordermart.functions.storage import stored
from ordermart.operators import with_mart_tables
from ordermart.operators.reports import key_totals, total_of_keys, with_known_customers


def _known_periods(fact: DataFrame, customers: DataFrame, period: F.Column) -> DataFrame:
    """(customer_id, period) once for each period in which a known customer
    ordered. Repeats go before the join, so a customer with a large share of
    all lines reaches it with a row per period."""
    dated = fact.where(F.col("order_date").isNotNull())
    return with_known_customers(dated.select("customer_id", period).distinct(), customers)


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order id (the empty id is one order): lines, distinct products and customers,
    smallest customer id, earliest order date, quantity, sales and profit."""
    lines = fact.where(F.col("order_id").isNotNull())
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("order_date").alias("order_date"),
        F.count("*").alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_total("price").alias("total_price"),
        money_total("profit").alias("total_profit"),
    )


def customer_lifetime_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer: first and last order date, distinct orders, lines, quantity, sales and
    profit."""
    per = fact.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_total("price").alias("total_price"),
        money_total("profit").alias("total_profit"),
    )
    return with_known_customers(per, customers)


def repeat_purchase_gaps(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase days and the gaps between consecutive ones per customer; the
    window runs over distinct (customer, day) rows."""
    days = _known_periods(fact, customers, F.col("order_date"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return gaps.groupBy("customer_id").agg(
        F.count("*").alias("purchase_days"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )


def first_year_cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Cohorts by year of first order and the share active in each later
    year up to the last year present. The year grid is generated per cohort
    (a handful of rows), never by pairing customers."""
    # A row per customer and year, stored once and read three times.
    active = stored(_known_periods(fact, customers, F.year("order_date").alias("year")))
    first = active.groupBy("customer_id").agg(F.min("year").alias("cohort_year"))
    cohorts = first.groupBy("cohort_year").agg(F.count("*").alias("cohort_size"))
    last_year = active.agg(F.max("year")).first()[0]
    grid = cohorts.select("cohort_year", "cohort_size",
                          F.explode(F.sequence("cohort_year", F.lit(last_year))).alias("year"))
    counts = active.join(first, "customer_id").groupBy("cohort_year", "year").agg(F.count("*").alias("active"))
    out = grid.join(counts, ["cohort_year", "year"], "left")
    return out.select(
        "cohort_year", "year", F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def rfm_scores(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by the share of customers
    strictly better placed; ties share a score."""
    per = fact.where(F.col("order_date").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(money_total("price"), F.lit(0.0)).alias("monetary"),
    )
    # One row per customer, stored once and read by all three rankings.
    per = stored(with_known_customers(per, customers))
    stats = per.agg(F.max("last").alias("latest"), F.count("*").alias("n")).first()
    if stats["n"] == 0:
        return per.select("customer_id", F.lit(None).cast("int").alias("recency_days"), "frequency", "monetary",
                          *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")])
    n = stats["n"]
    per = per.withColumn("recency_days", F.datediff(F.lit(stats["latest"]), "last"))
    specs = [("recency_days", True, "r_before"), ("frequency", False, "f_before"), ("monetary", False, "m_before")]
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        hists = list(pool.map(lambda s: ranked_histogram(per, [], *s), specs))
    for (value, _, out), hist in zip(specs, hists):
        per = attach_ranks(per, [], hist, value, out)

    def score(before: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(before) / F.lit(n))).cast("int")

    return per.select("customer_id", "recency_days", "frequency", "monetary",
                      score("r_before").alias("r_score"), score("f_before").alias("f_score"),
                      score("m_before").alias("m_score"))


def new_vs_returning_customers_by_month(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order month: active known customers, those whose first month it is, and returning ones.

    A window finds each customer's first month: it uses the order in which
    the months leave the join with the known customers, so they are neither
    built nor sorted a second time."""
    months = _known_periods(fact, customers, F.trunc("order_date", "month").alias("month"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    out = months.withColumn("first_month", first).groupBy("month").agg(
        F.count("*").alias("active"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new"),
    )
    return out.withColumn("returning", F.col("active") - F.col("new"))


def customer_rank_in_region(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Every known customer's profit rank within its region (1 + customers
    of the region with a strictly greater total; NULL totals unranked)."""
    totals = fact.groupBy("customer_id").agg(money_total("profit").alias("total_profit"))
    # One row per customer, stored once: read by the ranking, the region sizes and the output.
    totals = stored(totals.join(customers.select("customer_id", "customer_name", "region"), "customer_id"))
    ranked = count_strictly_before(totals, ["region"], "total_profit", descending=True, out="before")
    sizes = stored(totals.where(F.col("total_profit").isNotNull()).groupBy(
        F.col("region").alias("_region")).agg(F.count("*").alias("region_customers")))
    out = ranked.join(sizes, F.col("region").eqNullSafe(F.col("_region")), "left")
    return out.select(
        "region", "customer_id", "customer_name", "total_profit",
        (F.col("before") + 1).cast("int").alias("rank"),
        F.coalesce("region_customers", F.lit(0)).cast("bigint").alias("region_customers"),
    )


def profit_by_country_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country and (contact) state: distinct known customers and profit."""
    known = with_known_customers(key_totals(fact, "customer_id", "country", "state"), customers)
    return known.groupBy("country", "state").agg(F.count_distinct("customer_id").alias("customers"), total_of_keys())


def _pairs_within_orders(items: DataFrame) -> DataFrame:
    """(product_a, product_b, n) over all pairs inside each order of
    ``items`` (distinct order_id, product_id rows)."""
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n"))


def basket_product_pairs(fact: DataFrame, min_support: int = 3) -> DataFrame:
    """Unordered product pairs bought in the same order, with the number of
    orders holding both, kept at ``min_support`` or more.

    Products in fewer than ``min_support`` orders cannot be in a frequent
    pair and are dropped first. A frequent pair must also occur outside the
    ``min_support - 1`` largest orders, so pairs are enumerated only in all
    other orders. What the few largest orders add (a blank or shared order
    id can collect a large share of all lines) is found by looking up the
    pairs among their products."""
    items = fact.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    items = items.select("order_id", "product_id").distinct()
    frequent = items.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_support)
    items = stored(items.join(frequent.select("product_id"), "product_id", "left_semi"))
    sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    largest = [r["order_id"] for r in sizes.orderBy(F.desc("size"), "order_id").limit(max(min_support - 1, 0)).collect()]
    in_largest = F.col("order_id").isin(largest)
    pairs = _pairs_within_orders(items.where(~in_largest))
    members = items.where(in_largest)
    both = (pairs.select("product_a", "product_b").join(members.withColumnRenamed("product_id", "product_a"), "product_a")
            .join(members.withColumnRenamed("product_id", "product_b"), ["order_id", "product_b"]))
    more = both.groupBy("product_a", "product_b").agg(F.count("*").alias("n"))
    return pairs.unionByName(more).groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_together")).where(
        F.col("orders_together") >= min_support)


def customer_identity_groups(contacts: DataFrame) -> DataFrame:
    """Connected components of customers sharing a lower-cased non-empty
    email or a cleaned phone of at least 10 digits.

    Each customer is linked to the smallest customer id with the same
    value, never to all of them."""
    email = F.lower("email")
    members = (contacts.where(F.col("email").isNotNull() & (email != ""))
               .select("customer_id", F.concat(F.lit("e:"), email).alias("link"))
               .unionByName(contacts.where(F.length("phone") >= 10)
                            .select("customer_id", F.concat(F.lit("p:"), F.col("phone")).alias("link"))))
    members = stored(members.distinct())
    first = members.groupBy("link").agg(F.min("customer_id").alias("first_id"))
    groups = stored(connected_components(members.join(first, "link"), "customer_id", "first_id"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


# Independent DuckDB statements of the customer analytics over the raw feeds.
_M = "round(sum(round({c}::DECIMAL(28,6), 2)), 2)::DOUBLE"
_KNOWN = "fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id"

ORDER_TOTALS_SQL = with_mart_tables(f"""
SELECT order_id, min(customer_id) AS customer_id, count(DISTINCT customer_id) AS customers,
       min(order_date) AS order_date, count(*) AS lines, count(DISTINCT product_id) AS products,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, {_M.format(c='price')} AS total_price,
       {_M.format(c='profit')} AS total_profit
FROM fact_orders WHERE order_id IS NOT NULL GROUP BY 1
""")

CUSTOMER_LIFETIME_SUMMARY_SQL = with_mart_tables(f"""
SELECT f.customer_id, min(f.order_date) AS first_order, max(f.order_date) AS last_order,
       count(DISTINCT f.order_id) AS orders, count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       {_M.format(c='f.price')} AS total_price, {_M.format(c='f.profit')} AS total_profit
FROM {_KNOWN} GROUP BY 1
""")

REPEAT_PURCHASE_GAPS_SQL = with_mart_tables(f"""
, d AS (SELECT DISTINCT f.customer_id, f.order_date FROM {_KNOWN} WHERE f.order_date IS NOT NULL),
g AS (SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1
""")

FIRST_YEAR_COHORT_RETENTION_SQL = with_mart_tables(f"""
, a AS (SELECT DISTINCT f.customer_id, CAST(year(f.order_date) AS INTEGER) AS year FROM {_KNOWN}
        WHERE f.order_date IS NOT NULL),
fy AS (SELECT customer_id, min(year) AS cohort_year FROM a GROUP BY 1),
co AS (SELECT cohort_year, count(*) AS cohort_size FROM fy GROUP BY 1),
grid AS (SELECT cohort_year, cohort_size, unnest(range(cohort_year, (SELECT max(year) FROM a) + 1)) AS year FROM co),
act AS (SELECT fy.cohort_year, a.year, count(*) AS active FROM a JOIN fy USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_year, CAST(g.year AS INTEGER) AS year, g.cohort_size, coalesce(act.active, 0) AS active,
       coalesce(act.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act ON g.cohort_year = act.cohort_year AND g.year = act.year
""")

RFM_SCORES_SQL = with_mart_tables(f"""
, per AS (
    SELECT f.customer_id, max(f.order_date) AS last, count(DISTINCT f.order_id) AS frequency,
           coalesce({_M.format(c='f.price')}, 0.0) AS monetary
    FROM {_KNOWN} WHERE f.order_date IS NOT NULL GROUP BY 1
), r AS (SELECT *, CAST((SELECT max(last) FROM per) - last AS INTEGER) AS recency_days FROM per),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM r r2 WHERE r2.recency_days > r.recency_days) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM r r2 WHERE r2.frequency < r.frequency) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM r r2 WHERE r2.monetary < r.monetary) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM r
""")

NEW_VS_RETURNING_CUSTOMERS_BY_MONTH_SQL = with_mart_tables(f"""
, m AS (SELECT DISTINCT f.customer_id, date_trunc('month', f.order_date)::DATE AS month FROM {_KNOWN}
        WHERE f.order_date IS NOT NULL),
fm AS (SELECT customer_id, min(month) AS first_month FROM m GROUP BY 1)
SELECT month, count(*) AS active, count(*) FILTER (WHERE month = first_month) AS new,
       count(*) - count(*) FILTER (WHERE month = first_month) AS returning
FROM m JOIN fm USING (customer_id) GROUP BY 1
""")

CUSTOMER_RANK_IN_REGION_SQL = with_mart_tables(f"""
, t AS (SELECT c.region, f.customer_id, c.customer_name, {_M.format(c='f.profit')} AS total_profit
        FROM {_KNOWN} GROUP BY 1, 2, 3)
SELECT region, customer_id, customer_name, total_profit,
       CASE WHEN total_profit IS NOT NULL THEN CAST(rank() OVER (PARTITION BY region ORDER BY total_profit DESC NULLS LAST) AS INTEGER) END AS rank,
       count(total_profit) OVER (PARTITION BY region) AS region_customers
FROM t
""")

PROFIT_BY_COUNTRY_STATE_SQL = with_mart_tables(f"""
SELECT f.country, f.state, count(DISTINCT f.customer_id) AS customers, {_M.format(c='f.profit')} AS total_profit
FROM {_KNOWN} GROUP BY 1, 2
""")

BASKET_PRODUCT_PAIRS_SQL = with_mart_tables("""
, i AS (SELECT DISTINCT order_id, product_id FROM fact_orders
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND product_id <> '')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
""")


def customer_churn_by_cohort(fact: DataFrame, customers: DataFrame, quiet_days: int = 365) -> DataFrame:
    """Per cohort (year of first order): customers, and those whose last
    order lies more than ``quiet_days`` before the latest order date of the
    data (churned), with the churn rate."""
    dated = fact.where(F.col("order_date").isNotNull())
    per = dated.groupBy("customer_id").agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    per = stored(with_known_customers(per, customers))
    latest = per.agg(F.max("last")).first()[0]
    churned = F.datediff(F.lit(latest), F.col("last")) > quiet_days
    out = per.groupBy(F.year("first").alias("cohort_year")).agg(
        F.count("*").alias("customers"), F.count_if(churned).alias("churned"))
    return out.withColumn("churn_rate", F.col("churned") / F.col("customers"))


CUSTOMER_CHURN_BY_COHORT_SQL = with_mart_tables(f"""
, per AS (SELECT f.customer_id, min(f.order_date) AS first, max(f.order_date) AS last FROM {_KNOWN}
          WHERE f.order_date IS NOT NULL GROUP BY 1),
mx AS (SELECT max(last) AS latest FROM per)
SELECT CAST(year(first) AS INTEGER) AS cohort_year, count(*) AS customers,
       count(*) FILTER (WHERE (SELECT latest FROM mx) - last > 365) AS churned,
       count(*) FILTER (WHERE (SELECT latest FROM mx) - last > 365) / count(*) AS churn_rate
FROM per GROUP BY 1
""")


def basket_pair_lift(fact: DataFrame, min_support: int = 3) -> DataFrame:
    """Frequent product pairs with association measures: orders holding each
    product, confidence both ways (share of orders with one product that
    also hold the other) and lift (how much more often the pair occurs than
    if the products were bought independently)."""
    items = fact.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    items = items.select("order_id", "product_id").distinct()
    total_orders = items.select("order_id").distinct().count()
    per_product = items.groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = basket_product_pairs(fact, min_support)
    a = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    b = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    out = pairs.join(a, "product_a").join(b, "product_b")
    together = F.col("orders_together")
    return out.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / F.col("orders_a")).alias("confidence_a_to_b"),
        (together / F.col("orders_b")).alias("confidence_b_to_a"),
        (together * F.lit(total_orders) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )


BASKET_PAIR_LIFT_SQL = with_mart_tables("""
, i AS (SELECT DISTINCT order_id, product_id FROM fact_orders
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND product_id <> ''),
p AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS total FROM i),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT pairs.product_a, pairs.product_b, orders_together, pa.n AS orders_a, pb.n AS orders_b,
       orders_together / pa.n AS confidence_a_to_b, orders_together / pb.n AS confidence_b_to_a,
       orders_together * (SELECT total FROM t) / (pa.n * pb.n) AS lift
FROM pairs JOIN p pa ON pairs.product_a = pa.product_id JOIN p pb ON pairs.product_b = pb.product_id
""")
