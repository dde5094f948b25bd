"""Dimension, fact and summary jobs ("silver", "master" and "gold" layers).

Dimensions keep one row per exact key. The surviving row of a key is the
smallest under a fixed ordering of its other columns, taken with
``min(struct)``: that is a partial aggregate, combined map-side before the
shuffle, so a key holding a third of all rows never lands whole in one
task, and the result does not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import (
    clean_email,
    clean_phone,
    day_first_date,
    bad_date_text,
    exact_total,
    nulls_last_key,
    profit_cents,
    strip_spaces,
)
from ordermart.operators import with_mart_tables

# Landed customer columns that order duplicate rows of one key.
CUSTOMER_SURVIVOR_ORDER = [
    "customer_name", "email", "phone", "address", "country", "city", "state", "segment",
    "region", "postal_code",
]
PRODUCT_SURVIVOR_ORDER = ["category", "sub_category", "product_name", "state", "unit_price"]

DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "country", "segment", "region"]
DIM_CONTACT_COLUMNS = ["customer_id", "email", "phone", "address", "city", "state", "postal_code"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category", "unit_price"]
TYPED_ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
    "quantity", "price", "discount", "profit",
]
FACT_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "country", "segment", "region",
    "email", "phone", "address", "city", "state", "postal_code",
    "product_id", "product_name", "category", "sub_category", "unit_price",
    "quantity", "price", "discount", "profit",
]
SUMMARY_COLUMNS = ["year", "category", "sub_category", "customer_id", "total_profit"]


def filter_key_present(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is neither NULL nor the empty string."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != ""))


def dedup_by_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the first under ``order`` ascending, NULLs last.

    Implemented as ``groupBy(key).agg(min(struct))``: partial aggregation
    collapses duplicates before the shuffle. Columns equal under the order
    are also equal in the row, so the survivor is fully determined when
    ``order`` covers every non-key column.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    payload = F.struct(*[F.col(c) for c in rest]) if rest else F.lit(None)
    best = F.min(F.struct(nulls_last_key(*order).alias("k"), payload.alias("p"))).alias("best")
    out = df.groupBy(*keys).agg(best)
    cols = [F.col(k) for k in keys]
    for i, c in enumerate(order):
        cols.append(F.col(f"best.k.v{i}").alias(c))
    for c in rest:
        cols.append(F.col(f"best.p.{c}").alias(c))
    return out.select(*cols)


def customer_survivors(customers: DataFrame) -> DataFrame:
    """Landed customer rows reduced to the one surviving row per valid key,
    shared by both customer dimensions so they agree on the source row."""
    valid = filter_key_present(customers.select("customer_id", *CUSTOMER_SURVIVOR_ORDER), "customer_id")
    return dedup_by_key(valid, "customer_id", CUSTOMER_SURVIVOR_ORDER)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer profile without contact details, one row per key."""
    return customer_survivors(customers).select(*DIM_CUSTOMER_COLUMNS)


def contacts_from_survivors(survivors: DataFrame) -> DataFrame:
    """Contact columns of the surviving customer rows: email without ``#ERROR!``, phone digits only,
    address, city, state and postal code trimmed."""
    return survivors.select(
        "customer_id",
        clean_email("email").alias("email"),
        clean_phone("phone").alias("phone"),
        strip_spaces("address").alias("address"),
        strip_spaces("city").alias("city"),
        strip_spaces("state").alias("state"),
        strip_spaces("postal_code").alias("postal_code"),
    )


def dim_customer_contacts(customers: DataFrame) -> DataFrame:
    """Personal contact details in their own dimension, email and phone
    cleaned, one row per key (same survivor as ``dim_customers``)."""
    return contacts_from_survivors(customer_survivors(customers))


def dim_products(products: DataFrame) -> DataFrame:
    """Product dimension without price area, one row per key."""
    valid = filter_key_present(products.select("product_id", *PRODUCT_SURVIVOR_ORDER), "product_id")
    return dedup_by_key(valid, "product_id", PRODUCT_SURVIVOR_ORDER).select(*DIM_PRODUCT_COLUMNS)


def _strict_date(text: str) -> F.Column:
    """``day_first_date`` that fails the job on a non-NULL text it cannot parse."""
    parsed = day_first_date(text)
    message = F.concat(F.lit(f"malformed {text}: '"), F.col(text), F.lit("'"))
    return F.when(bad_date_text(text), F.raise_error(message)).otherwise(parsed)


def type_order_lines(orders: DataFrame, truncate_discount: bool = False, carry: tuple[str, ...] = (),
                     on_error: str = "null") -> DataFrame:
    """Landed orders -> typed lines: day-first dates, int quantity, profit
    rounded to cents; lines with a NULL customer or product key are dropped
    (empty keys stay). A date text that is not a valid day-first date gives
    NULL, or fails the job naming the value with ``on_error="raise"``,
    whatever the session's ANSI setting. ``truncate_discount`` casts
    discount to int instead of keeping the fraction; ``carry`` names landed
    columns passed through. ``unparsed_date_counts`` reports how many date
    texts gave NULL."""
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")
    parse = _strict_date if on_error == "raise" else day_first_date
    discount = F.col("discount").try_cast("int") if truncate_discount else F.col("discount").cast("double")
    typed = orders.select(
        F.col("row_id"),
        strip_spaces("order_id").alias("order_id"),
        parse("order_date").alias("order_date"),
        parse("ship_date").alias("ship_date"),
        strip_spaces("ship_mode").alias("ship_mode"),
        strip_spaces("customer_id").alias("customer_id"),
        strip_spaces("product_id").alias("product_id"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("price").cast("double").alias("price"),
        discount.alias("discount"),
        profit_cents("profit").alias("profit"),
        *[F.col(c) for c in carry],
    )
    return typed.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())


def unparsed_date_counts(orders: DataFrame) -> DataFrame:
    """Side output of ``type_order_lines``: per date column, how many
    non-NULL texts failed to parse, over the lines it keeps."""
    kept = orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    counts = kept.agg(
        F.count_if(bad_date_text("order_date")).alias("order_date"),
        F.count_if(bad_date_text("ship_date")).alias("ship_date"),
    )
    return counts.select(F.explode(F.map_from_arrays(
        F.array(F.lit("order_date"), F.lit("ship_date")),
        F.array("order_date", "ship_date"),
    )).alias("column", "unparsed"))


def fact_orders(
    typed: DataFrame,
    customers: DataFrame,
    contacts: DataFrame | None,
    products: DataFrame,
) -> DataFrame:
    """Typed lines enriched from the three dimensions by left joins on exact
    keys; no line is added or lost because dimension keys are unique.

    Products come first, as they add few columns: the lines are still narrow
    when they are exchanged by customer. Both customer dimensions are joined
    back to back on ``customer_id`` so the lines are exchanged once for both; the optimiser broadcasts a
    dimension only when its measured size is under the broadcast threshold
    and otherwise sort-merges, with adaptive skew splitting for hot keys.
    Passing ``contacts=None`` leaves the six contact columns out.
    """
    df = typed.join(products, "product_id", "left").join(customers, "customer_id", "left")
    if contacts is not None:
        df = df.join(contacts, "customer_id", "left")
    cols = FACT_COLUMNS if contacts is not None else [c for c in FACT_COLUMNS if c not in DIM_CONTACT_COLUMNS[1:]]
    return df.select(*cols)


def profit_summary(fact: DataFrame) -> DataFrame:
    """Exact (unrounded) profit total by order year, category, sub-category
    and customer. NULL keys form groups; the sum is partial-aggregated
    map-side before the shuffle."""
    return (
        fact.groupBy(
            F.year("order_date").alias("year"), "category", "sub_category", "customer_id"
        ).agg(exact_total("profit").alias("total_profit"))
    )


def customer_attributes(survivors: DataFrame) -> DataFrame:
    """Profile and cleaned contact columns of each surviving customer row in
    one frame, so the fact can take both dimensions with a single join."""
    return survivors.select(
        "customer_id",
        *DIM_CUSTOMER_COLUMNS[1:],
        clean_email("email").alias("email"),
        clean_phone("phone").alias("phone"),
        *[strip_spaces(c).alias(c) for c in ["address", "city", "state", "postal_code"]],
    )


def fact_orders_single_customer_join(typed: DataFrame, survivors: DataFrame, products: DataFrame) -> DataFrame:
    """Same rows and columns as ``fact_orders`` with both customer
    dimensions built from the same survivors: one join instead of two."""
    df = typed.join(products, "product_id", "left")
    return df.join(customer_attributes(survivors), "customer_id", "left").select(*FACT_COLUMNS)


# Independent DuckDB statements of the model jobs over the raw feeds.
BUILD_DIM_CUSTOMERS_SQL = with_mart_tables("SELECT * FROM dim_customers")
BUILD_DIM_CUSTOMER_CONTACTS_SQL = with_mart_tables("SELECT * FROM dim_customers_contact")
BUILD_DIM_PRODUCTS_SQL = with_mart_tables("SELECT * FROM dim_products_details")
TYPE_ORDER_LINES_SQL = with_mart_tables("SELECT * FROM typed_orders")
BUILD_FACT_ORDERS_SQL = with_mart_tables("SELECT * FROM fact_orders")
BUILD_PROFIT_SUMMARY_SQL = with_mart_tables("SELECT * FROM fact_profit_summary")
REFRESH_SALES_MART_SQL = with_mart_tables("""
SELECT 'bronze_orders_landing' AS "table", count(*) AS n FROM landed_orders
UNION ALL SELECT 'bronze_customers_landing', count(*) FROM landed_customers
UNION ALL SELECT 'bronze_products_landing', count(*) FROM landed_products
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_customers_contact', count(*) FROM dim_customers_contact
UNION ALL SELECT 'dim_products_details', count(*) FROM dim_products_details
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_profit_summary', count(*) FROM fact_profit_summary
""")
