"""Writing the mart out: the fact split by order month, and report files.

Both write into new folders and never delete: the partitioned fact is a
new version of a mart table (readers follow the commit log), and each
report export goes to a fresh export folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.model import FACT_COLUMNS


def write_fact_partitioned_by_month(fact: DataFrame, mart, table: str = "fact_orders_by_month") -> DataFrame:
    """Store the fact split into year=/month= folders (NULL dates in the
    NULL part) as a new version of ``table`` and return the row count of
    each part. Rows are rebalanced by part before the write: adaptive
    execution splits a month that holds a large share of the rows across
    several tasks and packs small months together, so files per part stay
    few without any part landing whole in one task. Counts come from the
    stored files."""
    parts = fact.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
    clustered = parts.hint("rebalance", "year", "month")
    commit = mart.write(table, clustered, partition_by=["year", "month"])
    stored = mart.read_path(commit.path)
    return stored.groupBy("year", "month").agg(F.count("*").alias("n")).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "n")


def read_fact_partitioned(spark: SparkSession, mart, table: str = "fact_orders_by_month") -> DataFrame:
    """The stored fact with its 24 columns (the part columns dropped)."""
    return mart.table(table).select(*FACT_COLUMNS)


def export_reports(spark: SparkSession, reports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report as CSV with a header into ``folder/<name>``. A
    sorted report keeps its range partitioning, so its part files, taken
    in name order, hold the rows in report order. NULL is an empty field,
    written quoted (``""``) so a one-column row holding NULL is not a blank
    line that readers skip. Values are written as their text form.
    Returns report and rows, counted from the written files."""
    counts = []
    for name, df in reports.items():
        path = f"{folder.rstrip('/')}/{name}"
        as_text = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])
        as_text.write.mode("errorifexists").option("header", "true").option("emptyValue", '""').csv(path)
        n = spark.read.option("header", "true").csv(path).count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "report string, rows bigint")
