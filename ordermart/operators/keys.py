"""Keys that were mistyped, and columns that determine others."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.storage import stored
from ordermart.operators.model import filter_key_present

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PRICE_LIST_COLUMNS = ["product_id", "category", "sub_category", "product_name", "state", "unit_price"]


def deletions(key: Column) -> Column:
    """The key and every text that lacks one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.concat(key.substr(F.lit(1), i - 1), key.substr(i + 1, F.length(key))))
    return F.array_distinct(F.concat(F.array(key), F.when(F.length(key) > 0, shorter).otherwise(F.array())))


def keys_within_one_edit(keys: DataFrame, known: DataFrame, key: str, known_key: str) -> DataFrame:
    """(key, known_key, edits) for all pairs that one inserted, deleted or
    replaced character turns into each other; A-Z equal a-z.

    Two texts one edit apart have a text in common once at most one
    character is left out of each, so the pairs are found by an equality
    join and then checked."""

    def variants(df: DataFrame, column: str, side: str) -> DataFrame:
        plain = F.translate(F.col(side), CAPITALS, CAPITALS.lower())
        rows = df.select(F.col(column).alias(side)).distinct().withColumn(f"{side}_plain", plain)
        return rows.withColumn("variant", F.explode(deletions(F.col(f"{side}_plain"))))

    pairs = variants(keys, key, "a").join(variants(known, known_key, "b"), "variant").select("a", "b", "a_plain", "b_plain").distinct()
    return pairs.withColumn("edits", F.levenshtein("a_plain", "b_plain")).where("edits <= 1").select(
        F.col("a").alias(key), F.col("b").alias(known_key), "edits")


def suggest_keys_for_orphans(orphans: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension keys at most one edit from each order key that matches
    none. ``orphans``: kind, key_value, lines, as ``orphan_order_keys`` gives them."""
    orphans = stored(orphans.where("key_value <> ''"))
    found = [keys_within_one_edit(orphans.where(F.col("kind") == kind), known.select(F.col(key).alias("suggested_key")), "key_value", "suggested_key")
             .withColumn("kind", F.lit(kind)) for kind, known, key in (("customer", customers, "customer_id"), ("product", products, "product_id"))]
    return found[0].unionByName(found[1]).join(orphans, ["kind", "key_value"]).select("kind", "key_value", "suggested_key", "edits", "lines")


def column_dependencies(rows: DataFrame, columns: list[str], max_violations: float = 0.01) -> DataFrame:
    """Smallest sets of ``columns`` that determine another column:
    determinant, dependent and violations, the rows to leave out so that the
    set determines the column. Up to ``max_violations`` of all rows may.

    Goes from small sets to large ones and tries a set only if no smaller
    one within it does. All sets of one size are counted in one job, over
    the distinct rows with their numbers."""
    texts = F.array(*[F.col(c).cast("string") for c in columns])
    counted = stored(rows.groupBy(texts.alias("row")).agg(F.count("*").alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    found: list[tuple[tuple[int, ...], int, int]] = []
    for size in range(len(columns) if total else 0):
        tried = [(x, a) for x in combinations(range(len(columns)), size) for a in range(len(columns))
                 if a not in x and not any(b == a and set(y) <= set(x) for y, b, _ in found)]
        if not tried:
            break
        sets = F.array(*[F.struct(F.lit(i).alias("number"), F.array(*[F.lit(c) for c in x]).cast("array<int>").alias("own"), F.lit(a).alias("other"))
                         for i, (x, a) in enumerate(tried)])
        cases = counted.select("row", "n", F.explode(sets).alias("set")).select(
            "n", "set.number", F.transform("set.own", lambda i: F.get("row", i)).alias("left"), F.get("row", F.col("set.other")).alias("right"))
        pairs = cases.groupBy("number", "left", "right").agg(F.sum("n").alias("n"))
        kept = pairs.groupBy("number", "left").agg(F.max("n").alias("n")).groupBy("number").agg(F.sum("n").alias("n"))
        found += [(*tried[r["number"]], total - r["n"]) for r in kept.collect() if total - r["n"] <= max_violations * total]
    named = [(",".join(columns[i] for i in x), columns[a], v) for x, a, v in found]
    return rows.sparkSession.createDataFrame(named, "determinant string, dependent string, violations bigint")


def price_list_dependencies(landed_products: DataFrame, max_violations: float = 0.01) -> DataFrame:
    """``column_dependencies`` of the landed price list, over rows with a product key."""
    return column_dependencies(filter_key_present(landed_products, "product_id"), PRICE_LIST_COLUMNS, max_violations)
