"""Feed profiling and integrity reports.

These jobs look at the raw and landed feeds for the defects the cleaning
rules deal with: malformed dates, repeated and re-sent records, keys that
differ only by padding, conflicting customer rows, orphan keys, late
arrivals. Each is a grouped aggregation (partial aggregation first, so a
hot key is combined map-side) or an anti/semi join against a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermart.functions import bad_date_text, day_first_date, strip_spaces
from ordermart.operators import with_mart_tables


def bad_order_values_report(landed_orders: DataFrame) -> DataFrame:
    """Distinct malformed order and ship date texts with their counts."""
    values = landed_orders.select("order_date", "ship_date").unpivot(
        [], ["order_date", "ship_date"], "column", "bad_value")
    return values.where(bad_date_text("bad_value")).groupBy("column", "bad_value").agg(F.count("*").alias("n"))


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def duplicate_order_records(order_lines: DataFrame) -> DataFrame:
    """row_ids delivered more than once: copies, files, whether all copies
    agree outside feed_file and landed_at, and the landing time span.
    Agreement is min(record) <=> max(record), a partial aggregate."""
    content = [c for c in order_lines.columns if c not in ("row_id", "feed_file", "landed_at")]
    record = F.struct(*content)
    out = order_lines.groupBy("row_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct("feed_file").alias("files"),
        F.min(record).eqNullSafe(F.max(record)).alias("identical"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return out.where(F.col("copies") > 1)


def dedup_order_feed(order_lines: DataFrame) -> DataFrame:
    """First delivery of each row_id: earliest landed_at, then smallest
    feed_file. ``min(struct)`` keeps it a partial aggregate."""
    rest = [c for c in order_lines.columns if c not in ("row_id", "landed_at", "feed_file")]
    best = F.min(F.struct("landed_at", "feed_file", *rest)).alias("b")
    out = order_lines.groupBy("row_id").agg(best)
    return out.select("row_id", *[F.col(f"b.{c}").alias(c) for c in order_lines.columns if c != "row_id"]) \
        .select(*order_lines.columns)


def customer_attribute_conflicts(landed_customers: DataFrame) -> DataFrame:
    """(workbook, customer_id) listed at least twice with conflicting name
    or email (NULL counts as one value)."""
    valid = landed_customers.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    email = strip_spaces("email")
    out = valid.groupBy("workbook", "customer_id").agg(
        F.count("*").alias("rows"),
        (F.count_distinct("customer_name") + F.max(F.col("customer_name").isNull()).cast("bigint")).alias("distinct_names"),
        (F.count_distinct(email) + F.max(F.col("email").isNull()).cast("bigint")).alias("distinct_emails"),
    )
    return out.where((F.col("rows") >= 2) & ((F.col("distinct_names") > 1) | (F.col("distinct_emails") > 1)))


def trimmed_key_collisions(order_lines: DataFrame, customer_sheet: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Keys written in several raw forms that collide once spaces are trimmed."""
    keys = (customer_sheet.select(F.lit("customers").alias("feed"), F.col("customer_id").alias("raw"))
            .unionByName(product_catalog.select(F.lit("products").alias("feed"), F.col("product_id").alias("raw")))
            .unionByName(order_lines.select(F.lit("order_customers").alias("feed"), F.col("customer_id").alias("raw")))
            .unionByName(order_lines.select(F.lit("order_products").alias("feed"), F.col("product_id").alias("raw"))))
    out = keys.where(F.col("raw").isNotNull()).groupBy("feed", strip_spaces("raw").alias("trimmed_key")).agg(
        F.count_distinct("raw").alias("raw_forms"), F.count("*").alias("rows"))
    return out.where(F.col("raw_forms") >= 2)


def product_price_spread_by_state(landed_products: DataFrame) -> DataFrame:
    """Per product of the price list: rows, price areas, lowest and highest list price and their
    spread."""
    valid = landed_products.where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    out = valid.groupBy("product_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("state").alias("areas"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    return out.withColumn("spread", F.col("max_price") - F.col("min_price"))


def line_price_consistency(fact: DataFrame, landed_products: DataFrame) -> DataFrame:
    """Per product: lines checked against the list price range and how many
    fall outside lo x q x (1 - d) - 0.01 .. hi x q x (1 - d) + 0.01.
    The price list is reduced to one (lo, hi) row per product first."""
    bounds = landed_products.where(
        F.col("product_id").isNotNull() & (F.col("product_id") != "") & F.col("unit_price").isNotNull()
    ).groupBy("product_id").agg(F.min("unit_price").alias("lo"), F.max("unit_price").alias("hi"))
    lines = fact.where(F.col("product_id").isNotNull() & (F.col("product_id") != "")
                       & F.col("quantity").isNotNull() & F.col("price").isNotNull() & F.col("discount").isNotNull())
    j = lines.select("product_id", "quantity", "price", "discount").join(bounds, "product_id")
    net = F.col("quantity") * (F.lit(1) - F.col("discount"))
    ok = (F.col("price") >= F.col("lo") * net - 0.01) & (F.col("price") <= F.col("hi") * net + 0.01)
    return j.groupBy("product_id").agg(F.count("*").alias("checked"), F.count_if(~ok).alias("inconsistent"))


def contact_completeness_by_region(dim_customers: DataFrame, dim_contacts: DataFrame) -> DataFrame:
    """Per customer region: customers, and how many have a well-formed email, a phone of at least ten
    digits and a postal code."""
    j = dim_customers.select("customer_id", "region").join(dim_contacts, "customer_id")
    return j.groupBy("region").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("email").rlike("^[^@]+@[^@]+$")).alias("with_email"),
        F.count_if(F.length("phone") >= 10).alias("with_phone"),
        F.count_if(F.col("postal_code").isNotNull() & (F.col("postal_code") != "")).alias("with_postal"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blanks (string columns only) and the exact
    number of distinct non-NULL values. Columns are unpivoted to
    (column, value text) pairs, de-duplicated with a partial aggregate and
    counted, so no task holds more than its share of distinct values."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    stacked = df.select([F.col(c).cast("string").alias(c) for c in df.columns]).unpivot(
        [], df.columns, "column", "value")
    per_value = stacked.groupBy("column", "value").agg(F.count("*").alias("n"))
    out = per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(strip_spaces("value") == "", F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    return out.select(
        "column", "rows", "nulls",
        F.when(F.col("column").isin(sorted(string_cols)), F.col("blanks")).cast("bigint").alias("blanks"),
        "distinct_values",
    )


def late_arrivals_by_month(order_lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per order month: lines with a valid order date, how many landed more than ``late_after_days``
    after it (by UTC date), and the largest lag."""
    dated = order_lines.select(day_first_date("order_date").alias("d"), utc_date("landed_at").alias("landed"))
    dated = dated.where(F.col("d").isNotNull()).withColumn("lag", F.datediff("landed", "d"))
    return dated.groupBy(F.trunc("d", "month").alias("month")).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("lag") > late_after_days).alias("late_lines"),
        F.max("lag").alias("max_lag_days"),
    )


def feed_file_inventory(order_lines: DataFrame) -> DataFrame:
    """Per received orders file: rows, distinct records, repeats, landing time span and the span of
    valid order dates."""
    d = day_first_date("order_date")
    out = order_lines.groupBy("feed_file").agg(
        F.count("*").alias("rows"),
        F.count_distinct("row_id").alias("distinct_records"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.min(d).alias("min_order_date"),
        F.max(d).alias("max_order_date"),
    )
    return out.select("feed_file", "rows", "distinct_records",
                      (F.col("rows") - F.col("distinct_records")).alias("repeated"),
                      "first_landed", "last_landed", "min_order_date", "max_order_date")


def orphan_order_keys(typed: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Order keys matching no dimension row, with their line counts. The
    lines are first reduced to one row per key, then anti-joined."""
    cust = typed.groupBy(F.col("customer_id").alias("key_value")).agg(F.count("*").alias("lines"))
    prod = typed.groupBy(F.col("product_id").alias("key_value")).agg(F.count("*").alias("lines"))
    cust = cust.join(dim_customers.select(F.col("customer_id").alias("key_value")), "key_value", "left_anti")
    prod = prod.join(dim_products.select(F.col("product_id").alias("key_value")), "key_value", "left_anti")
    return (cust.select(F.lit("customer").alias("kind"), "key_value", "lines")
            .unionByName(prod.select(F.lit("product").alias("kind"), "key_value", "lines")))


def referential_integrity_by_year(fact: DataFrame, dim_customers: DataFrame, dim_contacts: DataFrame,
                                  dim_products: DataFrame) -> DataFrame:
    """Per order year: fact lines, and how many found no customer, product or contact row."""
    lines = (fact.select("order_date", "customer_id", "product_id")
             .join(dim_customers.select("customer_id", F.lit(True).alias("c")), "customer_id", "left")
             .join(dim_contacts.select("customer_id", F.lit(True).alias("k")), "customer_id", "left")
             .join(dim_products.select("product_id", F.lit(True).alias("p")), "product_id", "left"))
    return lines.groupBy(F.year("order_date").alias("year")).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("c").isNull()).alias("no_customer"),
        F.count_if(F.col("p").isNull()).alias("no_product"),
        F.count_if(F.col("k").isNull()).alias("no_contact"),
    )


def shipped_before_ordered(typed: DataFrame) -> DataFrame:
    """Typed lines whose ship date precedes the order date, with the number of days early."""
    early = typed.where(F.col("ship_date") < F.col("order_date"))
    return early.select("row_id", "order_id", "order_date", "ship_date",
                        F.datediff("order_date", "ship_date").alias("days_early"))


def ship_delay_by_mode(fact: DataFrame) -> DataFrame:
    """Per ship mode: lines with both dates, mean, smallest and largest delay in days, and lines
    shipped before ordered."""
    dated = fact.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    delay = F.datediff("ship_date", "order_date")
    return dated.groupBy("ship_mode").agg(
        F.count("*").alias("lines"),
        F.avg(delay).alias("mean_delay"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        F.count_if(delay < 0).alias("early_lines"),
    )


# Independent DuckDB statements of the profiling reports over the raw feeds.
_DATE_OK = "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%d/%m/%Y')::DATE END"

BAD_ORDER_VALUES_REPORT_SQL = with_mart_tables(f"""
, v AS (SELECT 'order_date' AS "column", order_date AS bad_value FROM landed_orders
        UNION ALL SELECT 'ship_date', ship_date FROM landed_orders)
SELECT "column", bad_value, count(*) AS n FROM v
WHERE bad_value IS NOT NULL AND {_DATE_OK.format(c='bad_value')} IS NULL GROUP BY 1, 2
""")

DUPLICATE_ORDER_RECORDS_SQL = """
SELECT row_id, count(*) AS copies, count(DISTINCT feed_file) AS files,
       count(DISTINCT (order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity, price,
                       discount, profit)) = 1 AS identical,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM order_lines GROUP BY 1 HAVING count(*) > 1
"""

DEDUP_ORDER_FEED_SQL = """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity, price, discount,
       profit, feed_file, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY landed_at, feed_file) AS rn FROM order_lines
) WHERE rn = 1
"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = with_mart_tables("""
SELECT workbook, customer_id, count(*) AS rows,
       count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) AS distinct_names,
       count(DISTINCT trim(email, ' ')) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS distinct_emails
FROM landed_customers WHERE customer_id IS NOT NULL AND customer_id <> ''
GROUP BY 1, 2
HAVING count(*) >= 2 AND (distinct_names > 1 OR distinct_emails > 1)
""")

TRIMMED_KEY_COLLISIONS_SQL = """
WITH k AS (
    SELECT 'customers' AS feed, customer_id AS raw FROM customer_sheet
    UNION ALL SELECT 'products', product_id FROM product_catalog
    UNION ALL SELECT 'order_customers', customer_id FROM order_lines
    UNION ALL SELECT 'order_products', product_id FROM order_lines
)
SELECT feed, trim(raw, ' ') AS trimmed_key, count(DISTINCT raw) AS raw_forms, count(*) AS rows
FROM k WHERE raw IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT raw) >= 2
"""

PRODUCT_PRICE_SPREAD_BY_STATE_SQL = with_mart_tables("""
SELECT product_id, count(*) AS rows, count(DISTINCT state) AS areas, min(unit_price) AS min_price,
       max(unit_price) AS max_price, max(unit_price) - min(unit_price) AS spread
FROM landed_products WHERE product_id IS NOT NULL AND product_id <> '' GROUP BY 1
""")

LINE_PRICE_CONSISTENCY_SQL = with_mart_tables("""
, b AS (SELECT product_id, min(unit_price) AS lo, max(unit_price) AS hi FROM landed_products
        WHERE product_id IS NOT NULL AND product_id <> '' AND unit_price IS NOT NULL GROUP BY 1)
SELECT f.product_id, count(*) AS checked,
       count(*) FILTER (WHERE NOT (f.price >= b.lo * (f.quantity * (1 - f.discount)) - 0.01
                               AND f.price <= b.hi * (f.quantity * (1 - f.discount)) + 0.01)) AS inconsistent
FROM fact_orders f JOIN b ON f.product_id = b.product_id
WHERE f.quantity IS NOT NULL AND f.price IS NOT NULL AND f.discount IS NOT NULL
GROUP BY 1
""")

CONTACT_COMPLETENESS_BY_REGION_SQL = with_mart_tables("""
SELECT c.region, count(*) AS customers,
       count(*) FILTER (WHERE regexp_full_match(k.email, '[^@]+@[^@]+')) AS with_email,
       count(*) FILTER (WHERE length(k.phone) >= 10) AS with_phone,
       count(*) FILTER (WHERE k.postal_code IS NOT NULL AND k.postal_code <> '') AS with_postal
FROM dim_customers c JOIN dim_customers_contact k ON c.customer_id = k.customer_id GROUP BY 1
""")

LATE_ARRIVALS_BY_MONTH_SQL = f"""
WITH d AS (
    SELECT {_DATE_OK.format(c="trim(order_date, ' ')")} AS d, (landed_at AT TIME ZONE 'UTC')::DATE AS landed
    FROM order_lines
)
SELECT date_trunc('month', d)::DATE AS month, count(*) AS lines,
       count(*) FILTER (WHERE landed - d > 30) AS late_lines, CAST(max(landed - d) AS INTEGER) AS max_lag_days
FROM d WHERE d IS NOT NULL GROUP BY 1
"""

FEED_FILE_INVENTORY_SQL = f"""
SELECT feed_file, count(*) AS rows, count(DISTINCT row_id) AS distinct_records,
       count(*) - count(DISTINCT row_id) AS repeated, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       min({_DATE_OK.format(c="trim(order_date, ' ')")}) AS min_order_date,
       max({_DATE_OK.format(c="trim(order_date, ' ')")}) AS max_order_date
FROM order_lines GROUP BY 1
"""

ORPHAN_ORDER_KEYS_SQL = with_mart_tables("""
SELECT 'customer' AS kind, customer_id AS key_value, count(*) AS lines FROM typed_orders
WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers) GROUP BY 2
UNION ALL
SELECT 'product', product_id, count(*) FROM typed_orders
WHERE product_id NOT IN (SELECT product_id FROM dim_products_details) GROUP BY 2
""")

REFERENTIAL_INTEGRITY_BY_YEAR_SQL = with_mart_tables("""
SELECT CAST(year(order_date) AS INTEGER) AS year, count(*) AS lines,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers)) AS no_customer,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_products_details)) AS no_product,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers_contact)) AS no_contact
FROM fact_orders GROUP BY 1
""")

SHIPPED_BEFORE_ORDERED_SQL = with_mart_tables("""
SELECT row_id, order_id, order_date, ship_date, CAST(order_date - ship_date AS INTEGER) AS days_early
FROM typed_orders WHERE ship_date < order_date
""")

SHIP_DELAY_BY_MODE_SQL = with_mart_tables("""
SELECT ship_mode, count(*) AS lines, avg(ship_date - order_date) AS mean_delay,
       CAST(min(ship_date - order_date) AS INTEGER) AS min_delay, CAST(max(ship_date - order_date) AS INTEGER) AS max_delay,
       count(*) FILTER (WHERE ship_date < order_date) AS early_lines
FROM fact_orders WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1
""")

_ORDER_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
                  "quantity", "price", "discount", "profit", "feed_file", "landed_at"]
_ORDER_TEXT = {"order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id", "feed_file"}

COLUMN_PROFILE_ORDER_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if c in _ORDER_TEXT else "CAST(NULL AS BIGINT)")
    + f" AS blanks, count(DISTINCT {c}) AS distinct_values FROM order_lines"
    for c in _ORDER_COLUMNS)
