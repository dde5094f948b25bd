"""Landing ("bronze") jobs: one output row per raw record, text trimmed.

Landing drops nothing and keeps repeated records; it only removes
surrounding spaces from the key and profile text and, for products,
converts the price text to a number. Each job is a single projection, so
it runs as one scan-project stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import plain_number, strip_spaces
from ordermart.operators import with_mart_tables

# Header names of the raw feeds and the landed column each maps to.
ORDER_HEADERS = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Product ID": "product_id",
    "Quantity": "quantity",
    "Price": "price",
    "Discount": "discount",
    "Profit": "profit",
}
CUSTOMER_HEADERS = {
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "email": "email",
    "phone": "phone",
    "address": "address",
    "Country": "country",
    "City": "city",
    "State": "state",
    "Segment": "segment",
    "Region": "region",
    "Postal Code": "postal_code",
}
PRODUCT_HEADERS = {
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "State": "state",
    "Price per product": "unit_price",
}

ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
    "quantity", "price", "discount", "profit", "feed_file", "landed_at",
]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "address", "country", "city", "state",
    "segment", "region", "postal_code", "workbook", "sheet_row",
]
PRODUCT_COLUMNS = ["product_id", "category", "sub_category", "product_name", "state", "unit_price"]

ORDER_TRIMMED = ["order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id"]
CUSTOMER_TRIMMED = ["customer_id", "customer_name", "country", "segment", "region", "postal_code"]
PRODUCT_TRIMMED = ["product_id", "product_name", "category", "sub_category"]


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename raw headers to landed names; absent headers are skipped."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def trim_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Trim surrounding spaces of each listed column that exists."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: strip_spaces(c) for c in present})


def _ordered(df: DataFrame, first: list[str]) -> DataFrame:
    """Put the known columns first, in order; unknown extra columns follow."""
    known = [c for c in first if c in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in first])


def land_orders(raw: DataFrame) -> DataFrame:
    """Orders feed -> bronze_orders_landing rows."""
    return _ordered(trim_columns(rename_columns(raw, ORDER_HEADERS), ORDER_TRIMMED), ORDER_COLUMNS)


def land_customers(raw: DataFrame) -> DataFrame:
    """Customer workbook rows -> bronze_customers_landing rows (all text)."""
    return _ordered(trim_columns(rename_columns(raw, CUSTOMER_HEADERS), CUSTOMER_TRIMMED), CUSTOMER_COLUMNS)


def land_products(raw: DataFrame) -> DataFrame:
    """Price list rows -> bronze_products_landing rows, price as double."""
    df = trim_columns(rename_columns(raw, PRODUCT_HEADERS), PRODUCT_TRIMMED)
    if "unit_price" in df.columns:
        df = df.withColumn("unit_price", plain_number("unit_price"))
    return _ordered(df, PRODUCT_COLUMNS)


def rejected_prices(raw: DataFrame) -> DataFrame:
    """Price-list rows whose non-NULL price text is not a number, with the
    text as given, for follow-up with the sender."""
    df = rename_columns(raw, PRODUCT_HEADERS)
    bad = F.col("unit_price").isNotNull() & plain_number("unit_price").isNull()
    return df.where(bad).select(strip_spaces("product_id").alias("product_id"), "state",
                                F.col("unit_price").cast("string").alias("price_text"))


def unconverted_prices(raw: DataFrame) -> DataFrame:
    """Side output of ``land_products``: how many non-NULL price texts were
    not numbers (one row, column ``n``)."""
    df = rename_columns(raw, PRODUCT_HEADERS)
    return df.agg(F.count_if(F.col("unit_price").isNotNull() & plain_number("unit_price").isNull()).alias("n"))


# Independent DuckDB statements of the landing jobs over the raw feeds.
LAND_ORDERS_SQL = with_mart_tables("SELECT * FROM landed_orders")
LAND_CUSTOMERS_SQL = with_mart_tables("SELECT * FROM landed_customers")
LAND_PRODUCTS_SQL = with_mart_tables("""
SELECT product_id, category, sub_category, product_name, state, unit_price FROM landed_products
""")
LANDED_ROW_COUNTS_SQL = """
SELECT 'bronze_orders_landing' AS "table", count(*) AS n FROM order_lines
UNION ALL SELECT 'bronze_customers_landing', count(*) FROM customer_sheet
UNION ALL SELECT 'bronze_products_landing', count(*) FROM product_catalog
"""
