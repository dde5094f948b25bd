"""Locate and read feed tables.

A feed is named by a path (file, folder or glob) and a format. The mart's
three feeds are the orders feed, the customer workbook rows and the product
price list; a folder of Parquet tables named after them is one layout, JSON,
CSV and workbook files are others (see ``ordermart.sources.files``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDERS, CUSTOMERS, PRODUCTS = "orders", "customers", "products"
# Table name of each feed in a folder of Parquet tables.
FEED_TABLES = {ORDERS: "order_lines", CUSTOMERS: "customer_sheet", PRODUCTS: "product_catalog"}


class FeedMissingError(FileNotFoundError):
    """Raised before any load when a configured feed path matches no file."""

    def __init__(self, feed: str, path: str):
        super().__init__(f"input feed '{feed}' not found at {path}")
        self.feed = feed
        self.path = path


@dataclass(frozen=True)
class Feed:
    """Where one raw feed lives and how to read it."""

    name: str
    path: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        from ordermart.sources import files

        try:
            if self.format == "workbook":
                return files.read_customer_workbooks(spark, self.path, **self.options)
            if self.format == "price_list_csv":
                return files.read_price_lists(spark, self.path)
            if self.format == "json":
                return files.read_order_json(spark, self.path, files.ORDER_FILE_SCHEMA)
            return spark.read.format(self.format).options(**self.options).load(self.path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                raise FeedMissingError(self.name, self.path) from e
            raise


def table_path(folder: str, table: str) -> str:
    """Path of table ``table`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<table>.parquet``."""
    return spark.read.parquet(table_path(folder, table))


def parquet_feeds(folder: str) -> dict[str, Feed]:
    """The three feeds as Parquet tables in one folder."""
    return {name: Feed(name, table_path(folder, t)) for name, t in FEED_TABLES.items()}


def file_feeds(orders: str, customers: str, products: str) -> dict[str, Feed]:
    """The three feeds as raw files: orders as JSON, customers as workbooks,
    products as CSV price lists. Each path is a file, a folder or a glob."""
    return {ORDERS: Feed(ORDERS, orders, "json"), CUSTOMERS: Feed(CUSTOMERS, customers, "workbook"),
            PRODUCTS: Feed(PRODUCTS, products, "price_list_csv")}


def path_has_files(spark: SparkSession, path: str) -> bool:
    """True iff ``path`` is an existing file, or a folder or glob matching at
    least one file. Lists files only; reads no data."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    matches = fs.globStatus(hpath)
    if matches is None:
        return False
    for status in matches:
        if status.isFile():
            return True
        if fs.listFiles(status.getPath(), True).hasNext():
            return True
    return False


def check_feeds_present(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per feed: feed, path as given, found. Never raises for a
    missing feed; ``require_feeds`` turns a miss into an error."""
    rows = [(feed, path, path_has_files(spark, path)) for feed, path in paths.items()]
    return spark.createDataFrame(rows, "feed string, path string, found boolean")


def require_feeds(spark: SparkSession, feeds: dict[str, Feed]) -> None:
    """Fail naming the first missing feed, before anything is read or written."""
    for feed in feeds.values():
        if not path_has_files(spark, feed.path):
            raise FeedMissingError(feed.name, feed.path)


def file_digest(spark: SparkSession, path: str) -> str:
    """Order-independent fingerprint of the files at ``path`` and in its
    subfolders (name, size, modification time), from a listing on the executors; no content is read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length", "modificationTime")
    row = listing.agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
    ).first()
    return f"files:{row['n']}:{row['h']}"
