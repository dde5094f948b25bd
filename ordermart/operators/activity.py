"""Different customers of any period, from one stored sketch a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.storage import stored

#: 2**14 registers: a relative error of about 0.8 per cent.
SKETCH_SIZE = 14


def daily_customer_sketches(typed: DataFrame) -> DataFrame:
    """(day, sketch) of the customers with lines of each order date."""
    return typed.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("sketch"))


def _merged(a: Column, b: Column) -> Column:
    """Union of two sketches, either of which may be missing."""
    return F.coalesce(F.hll_union(a, b), a, b)


def _with_earlier(periods: DataFrame, days: int) -> DataFrame:
    """Each day's sketch merged with that of ``days`` days before."""
    earlier = periods.select(F.date_add("day", days).alias("day"), F.col("sketch").alias("earlier"))
    return periods.join(earlier, "day", "left").select("day", _merged(F.col("sketch"), F.col("earlier")).alias("sketch"))


def rolling_active_customers(sketches: DataFrame, periods: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Per day with lines: about how many different customers ordered in the
    last 7, 30 and 365 days, as active_7d and so on.

    A sketch takes no note of repeats, so a period of any length is the
    union of two overlapping ones whose length is a power of two. Those are
    built by doubling: a year takes nine steps instead of 364 unions a day."""
    span = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    wide, length = stored(calendar.join(sketches, "day", "left")), 1
    out = sketches.select("day")
    for period in sorted(periods):
        while length * 2 <= period:
            wide, length = stored(_with_earlier(wide, length)), length * 2
        whole = _with_earlier(wide, period - length) if period > length else wide
        out = out.join(whole.select("day", F.hll_sketch_estimate("sketch").alias(f"active_{period}d")), "day")
    return out
