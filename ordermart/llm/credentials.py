"""Credentials in texts, told apart from examples by who uses them.

Known forms are found by pattern: values assigned to names such as
``password``, access keys and long hexadecimal strings. Other long strings
of letters and digits are only candidates, and only if they look random:
paths and names consist of words between separators. Every candidate is counted over
the corpus by the number of different owners that hold it. A string that many
owners share is a copied example; one that few hold looks like a live
credential and is reported as ``opaque``. A page with a live credential may be
copied to other sites, so exact copies of a text count as one holder.

Only DataFrame operations are used, and only hashes of the strings are
stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.storage import stored

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind and pattern, in the order in which spans of one start are listed.
KINDS = [
    ("assign", ASSIGNMENT),
    ("access", "AKIA[A-Z0-9]{12,}"),
    ("hex", "[0-9a-f]{32,}"),
    ("opaque", "[A-Za-z0-9+/_-]{20,}"),
]
MIN_VALUE = 8
#: Runs that could be a word, an abbreviation or a number.
RUN = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
MAX_RUN = 3.5
MIN_BETWEEN_SEPARATORS = 10


def looks_random(value: Column) -> Column:
    """Whether a string has letters and digits that change so often that its
    runs are at most ``MAX_RUN`` characters long on average, and at most one
    separator in ``MIN_BETWEEN_SEPARATORS`` characters."""
    separators = F.regexp_count(value, F.lit("[+/_-]"))
    short_runs = F.length(value) - separators <= MAX_RUN * F.regexp_count(value, F.lit(RUN))
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & short_runs & (separators * MIN_BETWEEN_SEPARATORS <= F.length(value))


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """Per match its text and the characters between it and the match before.
    Splitting at the matches gives those gaps, and so all positions."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    zipped = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), zipped.alias("matches")))


def credential_candidates(texts: DataFrame) -> DataFrame:
    """(row, owner, print, kind, start, end, value) of all matches; ``print``
    is the hash of the text and ``value`` that of the credential itself. Positions count
    characters, the end is exclusive."""
    kinds = texts.select("row", "owner", F.xxhash64("text").alias("print"), F.explode(F.array_compact(F.array(*[
        _matches(F.col("text"), i, pattern) for i, (_, pattern) in enumerate(KINDS)]))).alias("k"))
    parts = kinds.select("row", "owner", "print", "k.kind", F.posexplode("k.matches").alias("i", "m")).where(
        F.col("m.found").isNotNull())
    size = F.length("m.found")
    upto = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("m.gap") + size).over(upto)
    assigned = F.regexp_extract("m.found", ASSIGNMENT, 2)
    value = F.when(F.col("kind") == 0, assigned).otherwise(F.col("m.found"))
    spans = parts.select("row", "owner", "print", "kind", (end - size).alias("start"), end.alias("end"), value.alias("value"))
    spans = spans.where(F.when(F.col("kind") == 0, F.length("value") >= MIN_VALUE).when(F.col("kind") == 3, looks_random(F.col("value"))).otherwise(True))
    return spans.withColumn("value", F.xxhash64("value"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start and kind, joined by commas."""
    names = F.array(*[F.lit(name) for name, _ in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number_of(spans: Column, kind: int) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def find_credentials(docs: DataFrame, id_column: str = "doc_id", text: str = "text", owner: str = "source",
                     max_owners: int = 10) -> DataFrame:
    """Per document: its id, the numbers of ``assign``, ``access`` and
    ``hex`` spans, their list ``base_spans``, ``n_opaque``, ``n_copied``
    (spans of any kind whose string more than ``max_owners`` owners hold)
    and ``spans``, the list of all spans.

    Spans are listed as ``kind:start:end``. An opaque string counts only if
    it looks random, at most ``max_owners`` owners hold it and it lies in no other span. A
    null text has no spans; rows without an owner count as one owner."""
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                               F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.col(text).alias("text")))
    found = stored(credential_candidates(texts))
    holders = found.groupBy("value", "print").agg(F.min("owner").alias("owner"))
    spread = stored(holders.groupBy("value").agg(F.count_distinct("owner").alias("owners")))
    judged = found.join(spread, "value").withColumn("copied", F.col("owners") > max_owners).where((F.col("kind") < 3) | ~F.col("copied"))
    span = F.struct("start", "kind", "end")
    per_row = judged.groupBy("row").agg(
        F.collect_list(F.when(F.col("kind") < 3, span)).alias("base"), F.collect_list(F.when(F.col("kind") == 3, span)).alias("more"),
        F.count_if("copied").alias("n_copied"))
    alone = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] <= m["start"]) & (b["end"] >= m["end"])))
    per_row = per_row.withColumn("more", alone)
    counts = [_number_of(F.col("base"), kind).alias(f"n_{KINDS[kind][0]}") for kind in range(3)]
    listed = per_row.select("row", *counts, _listed(F.col("base")).alias("base_spans"), F.size("more").cast("bigint").alias("n_opaque"),
                            "n_copied", _listed(F.concat("base", "more")).alias("spans"))
    zero, empty = F.lit(0).cast("bigint"), F.lit("")
    return texts.select("row", "id").join(listed, "row", "left").select(
        F.col("id").alias(id_column), *[F.coalesce(c, zero).alias(c) for c in ("n_assign", "n_access", "n_hex")],
        F.coalesce("base_spans", empty).alias("base_spans"), *[F.coalesce(c, zero).alias(c) for c in ("n_opaque", "n_copied")],
        F.coalesce("spans", empty).alias("spans"))
