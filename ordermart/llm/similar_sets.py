"""Near-duplicate documents by the similarity of their shingle sets.

Every set gets a fast similarity sketch, cut into bands. Sets that agree in
a whole band meet in one bucket. Copies of one set are a single entry,
however many documents hold it.

The entries of a bucket are not compared pair by pair. First each is
compared with one entry of its bucket, the pivot, on the full sets, and
links join them to groups. Then only entries of different groups can still
add a link that matters. Each has a small bit pattern of the elements it has
beyond the pivot, and one of those it lacks. Two entries' patterns and their
numbers of elements limit what they can have in common, so nearly all pairs
that are no link drop out inside the join, and the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.graph import connected_components
from ordermart.functions.storage import stored
from ordermart.llm.sketching import band_keys, shingle_sets, sketches
from ordermart.llm.text import SpanHasher, mix64, slices

#: 64-bit words of a bit pattern.
WORDS = 8


def _set_hashes(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for every set, whatever the text it came from."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix64(elements + np.uint64(1)), dtype=np.uint64)])
    return mix64(np.diff(sums[bounds]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sketcher(shingle: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        for batch, data, offsets in slices(batches):
            elements, bounds = shingle_sets(data, offsets, hasher, shingle)
            keys = band_keys(sketches(elements, bounds, bands * rows), rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(bounds), pa.int64()), pa.array(_set_hashes(elements, bounds)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands), pa.array(keys.ravel()))],
                ["id", "size", "entry", "keys"])

    return sketch


def _set_lister(shingle: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        for _, data, offsets in slices(batches):
            elements, bounds = shingle_sets(data, offsets, hasher, shingle)
            yield pa.RecordBatch.from_arrays([
                pa.array(_set_hashes(elements, bounds)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(elements.view(np.int64)))], ["entry", "elements"])

    return sets


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    first = sets.select(F.col("entry").alias("a"), F.col("elements").alias("left"))
    second = sets.select(F.col("entry").alias("b"), F.col("elements").alias("right"))
    both = pairs.join(first, "a").join(second, "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def _pattern(elements: Column) -> Column:
    """Bits of the elements: one for each, though some may share theirs."""
    def word(number: Column) -> Column:
        own = F.filter(elements, lambda x: F.shiftright(x, 6).bitwiseAND(F.lit(WORDS - 1)) == number)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda bits, x: bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), x.bitwiseAND(F.lit(63)).cast("int"))))

    return F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), word)


def _set_bits(patterns: list[Column]) -> Column:
    return sum((F.bit_count(reduce(Column.bitwiseAND, [F.get(p, F.lit(i)) for p in patterns])) for i in range(WORDS)), F.lit(0))


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For every (entry, lead): what the entry has beyond its lead and what
    it lacks of it, each as number, pattern and elements without a bit of their own."""
    own, other = sets, sets.select(F.col("entry").alias("lead"), F.col("elements").alias("other"))
    both = pairs.join(own, "entry").join(other, "lead")
    both = both.select("entry", "lead", F.array_except("elements", "other").alias("more"), F.array_except("other", "elements").alias("less"))
    found = both.select("entry", "lead", *[F.struct(F.size(c).alias("n"), _pattern(F.col(c)).alias("bits")).alias(c) for c in ("more", "less")])
    return found.select("entry", "lead", *[
        F.struct(f"{c}.n", f"{c}.bits", (F.col(f"{c}.n") - _set_bits([F.col(f"{c}.bits")])).alias("hidden")).alias(c) for c in ("more", "less")])


def _most_common(lead_size: Column) -> Column:
    """Upper limit of the elements that entries u and v of one bucket share."""
    def shared(part: str) -> Column:
        return _set_bits([F.col(f"u.{part}.bits"), F.col(f"v.{part}.bits")]) + F.least(f"u.{part}.hidden", f"v.{part}.hidden")

    return lead_size - F.col("u.less.n") - F.col("v.less.n") + shared("less") + shared("more")


def _connected(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(entry, component) of all entries with links in the buckets ``members``: key, entry, size, pivot."""
    members = members.where(F.col("entry") != F.col("pivot.entry"))
    pairs = members.where(_may_link(F.col("size"), F.col("pivot.size"), percent))
    pairs = pairs.select(F.least("entry", "pivot.entry").alias("a"), F.greatest("entry", "pivot.entry").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, percent))
    groups = stored(connected_components(links, "a", "b").withColumnRenamed("node", "entry"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("held"))
    group = F.struct(F.coalesce("held", F.lit(1)).alias("held"), F.coalesce("component", "entry").alias("component"))
    rest = stored(members.join(groups.join(sizes, "component"), "entry", "left").select(
        "key", "entry", "size", F.col("pivot.entry").alias("lead"), F.col("pivot.size").alias("lead_size"), group.alias("group")))
    mixed = rest.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("main")).where("least != main").select("key", "main")
    rest = stored(rest.join(mixed, "key"))
    if rest.isEmpty():
        return groups
    marked = stored(rest.join(stored(_differences(rest.select("entry", "lead").distinct(), sets)), ["entry", "lead"]))
    possible = (100 + percent) * _most_common(F.col("u.lead_size")) >= percent * (F.col("u.size") + F.col("v.size"))
    pairs = marked.where("group != main").alias("u").join(
        marked.alias("v"), (F.col("u.key") == F.col("v.key")) & (F.col("u.group") != F.col("v.group")) & _may_link(F.col("u.size"), F.col("v.size"), percent) & possible)
    pairs = pairs.select(F.least("u.entry", "v.entry").alias("a"), F.greatest("u.entry", "v.entry").alias("b")).distinct()
    links = links.union(_confirmed(pairs, sets, percent))
    return connected_components(links, "a", "b").withColumnRenamed("node", "entry")


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 2, percent: int = 80,
                   bands: int = 40, rows: int = 6) -> DataFrame:
    """Per document: its id, ``n_shingles`` (distinct shingles of ``shingle``
    words) and ``component_id``, the smallest id among the documents that
    links lead to. Two sets are linked if they share at least ``percent`` per
    cent of their union; every link is confirmed on the full sets.

    Words stand between ASCII white space, ASCII capitals count as small
    letters, and a text of fewer words than ``shingle`` is one shingle. A
    text without words, null ones included, is linked with nothing. Repeated
    rows are copies of each other. A null id is never a group's smallest,
    unless the group has no other.

    Candidates agree in one of ``bands`` bands of ``rows`` coordinates. A
    pair right at 80 per cent is missed with a chance of one in 190,000 by
    the defaults, a closer one far less often."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    prints = stored(source.mapInArrow(_sketcher(shingle, bands, rows), f"id {id_type}, size bigint, entry bigint, keys array<bigint>"))
    entries = stored(prints.where("size > 0").groupBy("entry").agg(
        F.min("id").alias("first_id"), F.max("size").alias("size"), F.any_value("keys").alias("keys")))
    places = entries.select(F.explode("keys").alias("key"), "entry", "size")
    shared = places.groupBy("key").agg(F.min(F.struct("entry", "size")).alias("pivot"), F.max("entry").alias("last")).where("pivot.entry != last")
    members = stored(places.join(stored(shared.select("key", "pivot")), "key"))

    wanted = entries.join(members.select("entry").distinct(), "entry", "left_semi").select("first_id")
    texts = source.join(wanted, F.col("id").eqNullSafe(F.col("first_id")), "left_semi").select("text")
    sets = texts.mapInArrow(_set_lister(shingle), "entry bigint, elements array<bigint>")
    sets = stored(sets.groupBy("entry").agg(F.any_value("elements").alias("elements")))

    groups = _connected(members, sets, percent)
    labelled = entries.select("entry", "first_id").join(groups, "entry", "left").withColumn("component", F.coalesce("component", "entry"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(labelled.join(smallest, "component").select("entry", "component_id"))
    found = prints.where("size > 0").select("id", "size", "entry").join(labels, "entry").select("id", "size", "component_id")
    return found.unionByName(prints.where("size = 0").select("id", "size", F.col("id").alias("component_id"))).select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id")
