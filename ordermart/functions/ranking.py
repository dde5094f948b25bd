"""Distributed ranking without a window over whole groups.

``count_strictly_before`` gives, for each row, how many rows of the same
group have a strictly greater (or smaller) value. A plain window would sort
a whole group in one task; with few groups (five regions, or a single
global ranking) that is a handful of tasks holding everything. Instead:

1. rows are reduced to a histogram of (group, value) -> count, with a
   partial aggregate, so a value shared by a third of the rows is one row;
2. the histogram is range-partitioned on (group, value) across all
   shuffle partitions, so each task holds a contiguous slice of it;
3. each task's exclusive running count is computed locally, and the
   per-(partition, group) totals (a table of partitions x groups rows,
   small and bounded) give each slice its offset;
4. the result is joined back on (group, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.storage import stored


def _same(left: list[str], right: list[str]):
    """NULL-safe equality of two lists of column names."""
    cond = None
    for a, b in zip(left, right):
        part = F.col(a).eqNullSafe(F.col(b))
        cond = part if cond is None else cond & part
    return cond


def ranked_histogram(df: DataFrame, group: list[str], value: str, descending: bool,
                     out: str = "before") -> DataFrame:
    """One row per distinct (group, value) with ``out``, the number of rows
    of ``df`` in the same group strictly before it in the chosen order.
    Runs eagerly: the range-split histogram is checkpointed."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value)
    order_v = F.desc(value) if descending else F.asc(value)
    hist = df.where(v.isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_n"))
    ordered = hist.repartitionByRange(parts, *[F.asc_nulls_first(g) for g in group], order_v)
    ordered = ordered.withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid", *group).orderBy(order_v).rowsBetween(Window.unboundedPreceding, -1)
    ordered = ordered.withColumn("_local", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    # Fix the partition ids on durable storage: both the offsets and the
    # local counts must see the same range split, also after a lost executor.
    ordered = ordered.checkpoint(eager=True)
    totals = ordered.groupBy("_pid", *group).agg(F.sum("_n").alias("_tot"))
    prior = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group],
        F.coalesce(F.sum("_tot").over(prior), F.lit(0)).alias("_off"))
    ranked = ordered.join(offsets, _same(["_pid", *group], ["_o_pid", *[f"_o_{g}" for g in group]]))
    return ranked.select(*group, value, (F.col("_local") + F.col("_off")).cast("bigint").alias(out))


def attach_ranks(df: DataFrame, group: list[str], ranked: DataFrame, value: str, out: str) -> DataFrame:
    """Join a ``ranked_histogram`` result back to the rows it was built from."""
    r = ranked.select(*[F.col(g).alias(f"_r_{g}") for g in group], F.col(value).alias("_r_value"), F.col(out))
    joined = df.join(r, _same([*group, value], [*[f"_r_{g}" for g in group], "_r_value"]), "left")
    return joined.select(*df.columns, out)


def count_strictly_before(df: DataFrame, group: list[str], value: str, descending: bool,
                          out: str = "before") -> DataFrame:
    """Add ``out``: the number of rows of the same ``group`` whose ``value``
    is strictly greater (``descending``) or strictly smaller. Rows with a
    NULL value get NULL. Groups compare NULL-safely."""
    return attach_ranks(df, group, ranked_histogram(df, group, value, descending, out), value, out)


def running_total(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``position`` (from 1) and ``running``, the sum of ``value`` up to
    and including the row, over all rows in the given order, which must have
    no ties. Works on range-partitioned slices like ``ranked_histogram``."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(df.repartitionByRange(parts, *order).withColumn("_slice", F.spark_partition_id()))
    totals = sliced.groupBy("_slice").agg(F.count("*").alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_rows", "_sum")])
    own = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sliced.withColumns({"position": F.row_number().over(own), "running": F.sum(value).over(own)}).join(offsets, "_slice").select(
        *df.columns, (F.col("position") + F.col("_rows_before")).alias("position"), (F.col("running") + F.col("_sum_before")).alias("running"))
