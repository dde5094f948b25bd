"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most three of 64 bits agree in one half
up to a single bit. So each half is indexed under 32 variants, each with one
bit left out, and any such pair meets under an equal key. Equal fingerprints
are one entry, however many documents carry them. The entries under a key
are compared, but only enough links to connect them are returned, never all
pairs. Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermart.functions.graph import connected_components
from ordermart.functions.storage import stored
from ordermart.llm.text import unused_name
from ordermart.llm.tokens import text_bytes

SEED = 42
BLOCK = 1 << 16


def simhash(words: list[bytes], size: int) -> int:
    """Fingerprint of a word sequence: a bit is set if more than half of the
    shingles' hashes have it. Fewer words than ``size`` are one shingle."""
    if not words:
        return 0
    count = max(len(words) - size + 1, 1)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)])) if len(words) >= size else iter([b" ".join(words)])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = sum(np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, count, BLOCK))
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _fingerprints(size: int):
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash((t or b"").lower().split(), size) for t in text_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "print"])

    return fingerprint


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits. Counted on unsigned values: numpy counts a negative number's bits without its sign."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _connect(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among ``prints``: each entry is
    reached once, and leaves the comparison then."""
    links, rest = [], prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            now = frontier.pop()
            near = _differing(rest, now) <= distance
            found, rest = rest[near], rest[~near]
            links.append((np.full(len(found), now), found))
            frontier.extend(found)
    return links


def _linker(distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches arrive sorted by key; a key's entries may span several."""
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        closing = pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([0])], ["key", "print"])
        for batch in chain(batches, [closing]):
            keys = np.concatenate([held[0], batch.column(0).to_numpy()])
            prints = np.concatenate([held[1], batch.column(1).to_numpy()])
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            held = keys[starts[-1]:], prints[starts[-1]:]
            sizes = np.diff(starts)
            pairs = starts[:-1][sizes == 2]
            a, b = prints[pairs], prints[pairs + 1]
            near = _differing(a, b) <= distance
            links = [(a[near], b[near])]
            for start, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                links += _connect(prints[start:start + size], distance)
            a, b = (np.concatenate(x) for x in zip(*links))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return link


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                   distance: int = 3) -> DataFrame:
    """Per document: its id, ``fingerprint`` (64 bits as a long) and
    ``component_id``, the smallest id among the documents that links of at
    most ``distance`` differing bits lead to.

    Words stand between ASCII white space; ASCII capitals count as small
    letters. Texts without words, null ones included, have fingerprint 0 and
    are linked like any other. ``distance`` can be 0 to 3."""
    if not 0 <= distance <= 3:
        raise ValueError("one half agrees up to one bit only for distances up to 3")
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    prints = stored(source.mapInArrow(_fingerprints(shingle), f"id {source.schema['id'].dataType.simpleString()}, print bigint"))
    entries = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")))

    # Key of variant b: the half that holds bit b, without that bit, and b itself.
    low = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda b: (
        F.expr("print & 4294967295").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("bigint"), b)))
        + b.cast("bigint") * (1 << 32)))
    high = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda b: (
        F.shiftrightunsigned("print", 32).bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("bigint"), b)))
        + (b.cast("bigint") + 32) * (1 << 32)))
    variants = entries.select(F.explode(F.concat(low, high)).alias("key"), "print")
    links = variants.repartition("key").sortWithinPartitions("key").mapInArrow(_linker(distance), "a bigint, b bigint")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "print")

    entries = entries.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = entries.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(entries.join(smallest, "component").select("print", "component_id"))
    return prints.join(labels, "print").select(F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without near copies: of each group one row stays, one with
    the smallest id. Null ids come after all others."""
    row = unused_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    key = F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"), F.col(row).alias("row"))
    first = simhash_groups(rows.select(key.alias("key"), F.col(text).alias("text")), "key", "text", **options)
    first = first.where(F.col("key") == F.col("component_id")).select(F.col("key.row").alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)
