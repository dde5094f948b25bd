"""Row by row comparison of two large tables that should be equal.

Each table is summed up as digests of key ranges: a row count and the sum of
the rows' hashes. Tasks add up their own rows first, so only digests travel.
The rows themselves are compared only in ranges whose digests differ. Keys
are ranged by their hash, which makes the ranges alike in size. There are
enough ranges for most to hold few rows even of a large table, and those that
differ are kept as bits: at most 16 MB, which every task can look them up in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.storage import stored

RANGES = 1 << 27


def row_hash(columns: list[str], salt: int = 0) -> Column:
    """Hash that tells a null in one column from a null in another. Each
    ``salt`` gives another hash."""
    return F.xxhash64(F.lit(salt), *[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def _range(keys: list[str], ranges: int) -> Column:
    return F.pmod(row_hash(keys), F.lit(ranges))


def differing_ranges(left: DataFrame, right: DataFrame, keys: list[str], ranges: int = RANGES) -> DataFrame:
    """(range) of key ranges in which the tables' rows differ."""
    def digests(df: DataFrame, sign: int) -> DataFrame:
        return df.select(_range(keys, ranges).alias("range"), F.lit(sign).alias("n"),
                         (row_hash(left.columns).cast("decimal(20,0)") * sign).alias("hash"))

    sums = digests(left, 1).union(digests(right, -1)).groupBy("range").agg(F.sum("n").alias("n"), F.sum("hash").alias("hash"))
    return sums.where("n <> 0 OR hash <> 0").select("range")


def _marked(marks: Column, position: Column) -> Column:
    """Whether the bit at ``position`` of a bitmap is set."""
    byte = F.conv(F.hex(F.substring(marks, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def differing_rows(left: DataFrame, right: DataFrame, keys: list[str], ranges: int = RANGES) -> DataFrame:
    """Rows that one table has more often than the other: the columns of
    ``left``, ``more_in`` (``left`` or ``right``) and ``copies``, how many more.

    Both tables have the same columns and are read twice. Nulls are equal to
    nulls. ``keys`` decide only which rows share a range; a changed row whose
    keys stay causes a single range to be compared."""
    bucket, position = F.bitmap_bucket_number("range"), F.bitmap_bit_position("range")
    suspects = stored(differing_ranges(left, right, keys, ranges).groupBy(bucket.alias("bucket")).agg(
        F.bitmap_construct_agg(position).alias("marks")))
    columns = left.columns
    sides = [df.select(F.struct(*columns).alias("row"), _range(keys, ranges).alias("range"), F.lit(sign).alias("n"))
             for df, sign in ((left, 1), (right, -1))]
    suspected = (bucket == F.col("bucket")) & _marked(F.col("marks"), position)
    counted = sides[0].union(sides[1]).join(F.broadcast(suspects), suspected, "left_semi").groupBy("row").agg(F.sum("n").alias("n")).where("n <> 0")
    return counted.select("row.*", F.when(F.col("n") > 0, "left").otherwise("right").alias("more_in"), F.abs("n").alias("copies"))
