"""The mart as one lazy chain of DataFrames.

``MartFrames`` wires the jobs together from the three raw feeds without
writing anything, so any report is a single Spark plan from the raw scans:
Catalyst prunes the columns each report needs, pushes filters into the
scans and drops joins whose columns a report never reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.storage import stored
from ordermart.operators import landing, model
from ordermart.sources.tables import FEED_TABLES, read_table


class MartFrames:
    """Lazy landing, dimension, fact and summary frames over raw feeds."""

    def __init__(self, order_lines: DataFrame, customer_sheet: DataFrame, product_catalog: DataFrame):
        self.order_lines = order_lines
        self.customer_sheet = customer_sheet
        self.product_catalog = product_catalog

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "MartFrames":
        """Feeds stored as Parquet tables named after them in ``folder``."""
        return cls(*(read_table(spark, folder, FEED_TABLES[f]) for f in ("orders", "customers", "products")))

    def with_missing_columns(self) -> "MartFrames":
        """The same frames with absent feed columns filled with NULL, so that
        checks can go on after reporting them."""

        def filled(df: DataFrame, headers: dict[str, str], columns: list[str]) -> DataFrame:
            df = landing.rename_columns(df, headers)
            return df.withColumns({c: F.lit(None).cast("string") for c in columns if c not in df.columns})

        return MartFrames(filled(self.order_lines, landing.ORDER_HEADERS, landing.ORDER_COLUMNS),
                          filled(self.customer_sheet, landing.CUSTOMER_HEADERS, landing.CUSTOMER_COLUMNS),
                          filled(self.product_catalog, landing.PRODUCT_HEADERS, landing.PRODUCT_COLUMNS))

    def with_stored_dimensions(self) -> "MartFrames":
        """The same frames with customers and products stored in the
        checkpoint folder. A join with an aggregate of the same plan keeps
        all lines of a key in one task; one with a stored table can be split."""
        out = MartFrames(self.order_lines, self.customer_sheet, self.product_catalog)
        out.customer_survivors = stored(self.customer_survivors)
        out.dim_products = stored(self.dim_products)
        return out

    def landing_tables(self) -> dict[str, DataFrame]:
        """The landing tables by the names of the checks of their columns."""
        return {"products_columns": self.landed_products, "customers_columns": self.landed_customers, "orders_columns": self.landed_orders}

    @cached_property
    def landed_orders(self) -> DataFrame:
        return landing.land_orders(self.order_lines)

    @cached_property
    def landed_customers(self) -> DataFrame:
        return landing.land_customers(self.customer_sheet)

    @cached_property
    def landed_products(self) -> DataFrame:
        return landing.land_products(self.product_catalog)

    @cached_property
    def customer_survivors(self) -> DataFrame:
        return model.customer_survivors(self.landed_customers)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.customer_survivors.select(*model.DIM_CUSTOMER_COLUMNS)

    @cached_property
    def dim_contacts(self) -> DataFrame:
        return model.contacts_from_survivors(self.customer_survivors)

    @cached_property
    def dim_products(self) -> DataFrame:
        return model.dim_products(self.landed_products)

    @cached_property
    def typed_orders(self) -> DataFrame:
        return model.type_order_lines(self.landed_orders)

    @cached_property
    def fact(self) -> DataFrame:
        return model.fact_orders_single_customer_join(self.typed_orders, self.customer_survivors, self.dim_products)

    @cached_property
    def summary(self) -> DataFrame:
        return model.profit_summary(self.fact)


class StoredFrames:
    """The same frames as ``MartFrames``, read from the tables a refresh
    stored (``plans.mart.refresh_mart``). Reports take either: after a
    refresh, repeated reports scan the stored fact instead of re-deriving it
    from the raw feeds."""

    def __init__(self, mart):
        commits = mart.latest_commits()

        def table(name: str) -> DataFrame:
            if name not in commits:
                raise KeyError(f"table {name} has no committed version in {mart.location}")
            return mart.read(commits[name])

        self.landed_orders = table("bronze_orders_landing")
        self.landed_customers = table("bronze_customers_landing")
        self.landed_products = table("bronze_products_landing")
        self.dim_customers = table("dim_customers")
        self.dim_contacts = table("dim_customers_contact")
        self.dim_products = table("dim_products_details")
        self.fact = table("fact_orders")
        self.summary = table("fact_profit_summary")

    @cached_property
    def typed_orders(self) -> DataFrame:
        return model.type_order_lines(self.landed_orders)
