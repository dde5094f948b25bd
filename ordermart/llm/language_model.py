"""Two-word language model in a log-frequency Bloom filter.

Training counts of words and word pairs are rounded down to powers of two.
An n-gram counted at level q (2^(q-1) or more) is put into a Bloom filter
q times, once for each level up to its own. A worker asks for level 1, 2
and so on until the filter says no, and has the rounded count. The filter
keeps no n-gram, only about twelve bits for each entry, whatever the size of
the corpus. A filter too large for a worker is broadcast one group of hash
ranges at a time: each pass over the texts scores the tokens whose pair lies
in its group, and a text's score is the sum of its passes.

Counting: each task sums the n-grams it sees and ships them as sorted
blocks of 64-bit hashes, one block per range of hashes, so neither a common
word nor the number of different pairs puts load on one task. Each range
builds its own part of the filter.

Words that make up at least a millionth of all tokens, a million words at
most, are broadcast with exact counts. The others' exact counts are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.storage import stored
from ordermart.llm.text import SPACED, SpanHasher, hash_fold, mix64, per_row, slices, spans

END = np.uint64(0x5BD1E995)  # stands before the first word and after the last
PROBES = 7
TASK_TOKENS = 2_000_000
COMMON_SHARE = 1e-6
#: Bytes of training text for each hash range.
RANGE_BYTES = 8 << 20


def _token_stream(hasher: SpanHasher, data: np.ndarray, offsets: np.ndarray):
    """Hashes of a slice's tokens, of their predecessors, and the token bounds of each row."""
    starts, ends, first = spans(data, offsets, SPACED)
    bounds = first + np.arange(len(first))
    tokens = np.full(bounds[-1], END, np.uint64)
    of_words = np.ones(len(tokens), bool)
    of_words[bounds[1:] - 1] = False
    tokens[of_words] = hasher(data, starts, ends)
    before = np.concatenate([[END], tokens[:-1]])
    return tokens, before, bounds


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix64(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """Hash range of each n-gram: equal ranges in ascending order."""
    return (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _counter(parts: int):
    def flush(order: int, grams: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(grams), return_counts=True)
        cuts = np.searchsorted(_part_of(values, parts), np.arange(parts + 1, dtype=np.uint64))
        filled = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.RecordBatch.from_arrays([
            pa.array([order] * len(filled), pa.int32()), pa.array([p for p, _, _ in filled], pa.int32()),
            pa.array([values[a:b].tobytes() for _, a, b in filled], pa.binary()),
            pa.array([counts[a:b].astype("<u4").tobytes() for _, a, b in filled], pa.binary()),
        ], ["order", "part", "grams", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        held: dict[int, list[np.ndarray]] = {1: [], 2: []}
        size = 0
        for _, data, offsets in slices(batches):
            tokens, before, _ = _token_stream(hasher, data, offsets)
            held[1].append(tokens)
            held[2].append(_pairs(before, tokens))
            size += len(tokens)
            if size >= TASK_TOKENS:
                yield from (flush(order, grams) for order, grams in held.items())
                held, size = {1: [], 2: []}, 0
        if size:
            yield from (flush(order, grams) for order, grams in held.items())

    return count


def _positions(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    start = mix64(grams + np.uint64(level * 0xD6E8FEB86659FD93 % (1 << 64)))
    return start, (start << np.uint64(32) | start >> np.uint64(32)) | np.uint64(1)


def _build_part(bits_per_entry: int):
    """Merge one hash range: exact counts of single words, and the range's filter."""

    def build(table: pa.Table) -> pa.Table:
        grams = np.concatenate([np.frombuffer(x, "<u8") for x in table["grams"].to_pylist()])
        counts = np.concatenate([np.frombuffer(x, "<u4") for x in table["counts"].to_pylist()])
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        grams, counts = grams[first], np.add.reduceat(counts, first)
        levels = np.floor(np.log2(counts)).astype(np.int64) + 1
        size = -(-int(levels.sum()) * bits_per_entry // 8) * 8
        bits = np.zeros(size, bool)
        for level in range(1, int(levels.max()) + 1):
            at, step = _positions(grams[levels >= level], level)
            for _ in range(PROBES):
                bits[(at >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)] = True
                at += step
        words = int(table["order"][0].as_py()) == 1
        return pa.table({
            "order": pa.array([table["order"][0].as_py()], pa.int32()), "part": pa.array([table["part"][0].as_py()], pa.int32()),
            "grams": pa.array([grams.tobytes() if words else b""], pa.binary()),
            "counts": pa.array([counts.astype("<i8").tobytes() if words else b""], pa.binary()),
            "tokens": pa.array([int(counts.sum())], pa.int64()), "different": pa.array([len(grams)], pa.int64()),
            "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    return build


def _groups(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """First and last (exclusive) of consecutive hash ranges whose filters
    take at most ``limit`` bytes together. A larger range is a group of its own."""
    groups, first, held = [], 0, 0
    for part, size in enumerate(sizes.tolist()):
        if part > first and held + size > limit:
            groups.append((first, part))
            first, held = part, 0
        held += size
    return [*groups, (first, len(sizes))]


class CountFilter:
    """Rounded counts of the n-grams of one order in one group of hash
    ranges, asked for by membership probes."""

    def __init__(self, sizes: np.ndarray, first: int, last: int):
        """``sizes``: bytes of every hash range's own filter."""
        self.first, self.last = first, last
        sizes = np.where((np.arange(len(sizes)) >= first) & (np.arange(len(sizes)) < last), sizes, 0)
        self.sizes = sizes.astype(np.uint64) * np.uint64(8)
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.uint64)[:-1]
        self.data = np.zeros(int(sizes.sum()), np.uint8)

    @classmethod
    def restored(cls, parts: dict) -> "CountFilter":
        """A filter from its parts, ``vars(filter)``. Plain arrays travel to workers that lack this package."""
        found = cls.__new__(cls)
        vars(found).update(parts)
        return found

    def put(self, part: int, block: bytes) -> None:
        start = int(self.starts[part])
        self.data[start:start + len(block)] = np.frombuffer(block, np.uint8)

    def covers(self, grams: np.ndarray) -> np.ndarray:
        """Mask of the n-grams whose hash lies in the group."""
        part = _part_of(grams, len(self.sizes))
        return (part >= self.first) & (part < self.last)

    def level(self, grams: np.ndarray) -> np.ndarray:
        """Level of each n-gram, 0 for those the filter does not hold."""
        found = np.zeros(len(grams), np.int64)
        if not len(self.data):
            return found
        part = _part_of(grams, len(self.sizes)).astype(np.int64)
        alive, level = np.flatnonzero(self.sizes[part]), 1
        while len(alive):
            at, step = _positions(grams[alive], level)
            for _ in range(PROBES):
                own = part[alive]
                bit = (at >> np.uint64(32)) * self.sizes[own] >> np.uint64(32)
                byte = self.data[self.starts[own] + (bit >> np.uint64(3))]
                hit = (byte >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1
                alive, at, step = alive[hit], at[hit] + step[hit], step[hit]
            found[alive] = level
            level += 1
        return found


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for grams, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(grams, "<i8")), pa.array(np.frombuffer(counts, "<i8"))], ["word", "count"])


def _gathered(built: DataFrame, order: int, sizes: np.ndarray, group: tuple[int, int]) -> CountFilter:
    first, last = group
    found = CountFilter(sizes, first, last)
    own = built.where((F.col("order") == order) & F.col("part").between(first, last - 1))
    # One stored partition at a time, so the driver holds the filter once.
    for row in own.select("part", "bits").toLocalIterator():
        found.put(row["part"], row["bits"])
    return found


def _known_levels(rows: pa.RecordBatch, n_tokens: int) -> np.ndarray:
    """Word levels that earlier passes found, 0 for all other tokens."""
    if "levels" not in rows.schema.names:
        return np.zeros(n_tokens, np.int64)
    return np.frombuffer(b"".join(rows.column("levels").to_pylist()), np.uint8).astype(np.int64)


def _leveler(model):
    """Add the levels of the words in one group of hash ranges to ``levels``, a byte for each token."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, hasher = CountFilter.restored(model.value), SpanHasher(fold_case=True)
        for rows, data, offsets in slices(batches):
            tokens, _, bounds = _token_stream(hasher, data, offsets)
            levels = (_known_levels(rows, len(tokens)) + words.level(tokens)).astype(np.uint8)
            levels = pa.array([levels[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("row", "id", "text")), levels], ["row", "id", "text", "levels"])

    return add


def _scorer(model, weight: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, common, common_counts, total, different = model.value
        words, pairs = CountFilter.restored(words), CountFilter.restored(pairs)
        hasher = SpanHasher(fold_case=True)
        scale = total + 0.1 * (different + 1)

        def counts(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Exact count of common words, 0 for others; mask of the common ones."""
            if not len(common):
                return np.zeros(len(tokens)), np.zeros(len(tokens), bool)
            at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
            known = common[at] == tokens
            return np.where(known, common_counts[at], 0), known

        for rows, data, offsets in slices(batches):
            tokens, before, bounds = _token_stream(hasher, data, offsets)
            exact, known = counts(tokens)
            rare = ~known
            pair = _pairs(before, tokens)
            own = pairs.covers(pair)
            # A token's count also divides the probability of the next one.
            asked = rare & (own | np.append(own[1:], False))
            level = _known_levels(rows, len(tokens))[asked] + words.level(tokens[asked])
            # Rounded down where it adds to a probability and up where it divides
            # one, so that the probabilities after a word never exceed 1 in sum.
            low, high = exact.astype(float), exact.astype(float)
            low[asked] = np.where(level > 0, 2.0 ** (level - 1), 0)
            high[asked] = np.where(level > 0, 2.0 ** level - 1, 0)
            end_count = counts(np.array([END]))[0][0]
            past = np.concatenate([[end_count], high[:-1]])
            past[bounds[:-1]] = end_count
            together = pairs.level(pair)
            seen = np.minimum(np.where(together > 0, 2.0 ** (together - 1), 0), np.minimum(low, past))
            alone = (low + 0.1) / scale
            logs = np.where(own, np.log10((seen + weight * alone) / (past + weight)), 0)
            base = np.where(known, np.log10((exact + 0.1) / scale), 0)
            sums = [np.add.reduceat(x, bounds[:-1]) for x in (base, logs)]
            rare_bounds = np.concatenate([[0], np.cumsum(rare)])[bounds]
            yield pa.RecordBatch.from_arrays([
                rows.column("row"), rows.column("id"), pa.array(np.diff(bounds)),
                pa.array(per_row(known, bounds)), pa.array(sums[0]), pa.array(sums[1]),
                pa.ListArray.from_arrays(pa.array(rare_bounds.astype(np.int32)), pa.array(tokens[rare].view(np.int64))),
            ], ["row", "id", "n_tokens", "n_common", "common_score", "score", "rare"])

    return score


def score_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", folds: int = 10,
                    held_out_fold: int = 0, bits_per_entry: int = 12, max_filter_bytes: int = 1 << 30,
                    weight: float = 2000.0) -> DataFrame:
    """Log10 probability of every text under a model learned from all rows
    whose fold is not ``held_out_fold``.

    Tokens are the words between ASCII white space, ASCII capitals as small
    letters, and one end per text; a null text is the end alone. Returns the
    id, ``held_out``, ``n_tokens``, ``n_known`` (tokens of the training
    rows), ``train_tokens``, ``base_score`` (exact counts of single words
    plus 0.1) and ``score``: the count of the pair plus ``weight`` times the
    single word's probability, over the count of the word before plus
    ``weight``.

    The filters take ``bits_per_entry`` for each entry at every size. A
    worker holds at most ``max_filter_bytes`` of them at a time, half for
    words and half for pairs; larger ones take more passes over ``docs``."""
    fold = hash_fold(id_column, folds)
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    training = docs.where(fold.isNull() | (fold != held_out_fold)).select(F.col(text).alias("text"))
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // RANGE_BYTES
    blocks = training.mapInArrow(_counter(parts), "order int, part int, grams binary, counts binary")
    built = stored(blocks.groupBy("order", "part").applyInArrow(
        _build_part(bits_per_entry),
        "order int, part int, grams binary, counts binary, tokens bigint, different bigint, bits binary"))
    singles = built.where("order = 1")
    counted = singles.agg(F.sum("tokens"), F.sum("different")).first()
    total, different = counted[0] or 0, counted[1] or 0
    word_counts = singles.select("grams", "counts").mapInArrow(_word_rows, "word bigint, count bigint")
    # At most 1 / COMMON_SHARE words can reach this count.
    common = word_counts.where(F.col("count") >= max(1.0, COMMON_SHARE * total)).toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    sizes = np.zeros((2, parts), np.int64)
    for row in built.select("order", "part", F.octet_length("bits").alias("size")).collect():
        sizes[row["order"] - 1, row["part"]] = row["size"]
    word_groups, pair_groups = (_groups(x, max_filter_bytes // 2) for x in sizes)
    id_type = source.schema["id"].dataType.simpleString()
    context = docs.sparkSession.sparkContext
    if len(word_groups) + len(pair_groups) > 2:
        source = stored(source)  # every pass must see the same row numbers
    for group in word_groups[:-1]:
        model = context.broadcast(vars(_gathered(built, 1, sizes[0], group)))
        source = stored(source.mapInArrow(_leveler(model), f"row bigint, id {id_type}, text string, levels binary"))
        model.destroy()
    words = _gathered(built, 1, sizes[0], word_groups[-1])
    passes = []
    for group in pair_groups:
        model = context.broadcast((vars(words), vars(_gathered(built, 2, sizes[1], group)), hashes[order],
                                   common["count"].to_numpy(np.int64)[order], total, different))
        found = source.mapInArrow(_scorer(model, weight), (
            f"row bigint, id {id_type}, n_tokens bigint, n_common bigint, common_score double, score double, rare array<bigint>"))
        passes.append(stored(found.select("row", "score") if passes else found))
        model.destroy()
    scored = passes[0]
    if len(passes) > 1:
        sums = reduce(DataFrame.union, [x.select("row", "score") for x in passes]).groupBy("row").agg(F.sum("score").alias("score"))
        scored = scored.drop("score").join(sums, "row")

    scale = total + 0.1 * (different + 1)
    count = F.coalesce("count", F.lit(0))
    rare = scored.select("row", F.explode("rare").alias("word")).join(word_counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10((count + 0.1) / scale)).alias("rare_score"), F.count("count").alias("n_rare"))
    none = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column), F.coalesce(hash_fold("id", folds) == held_out_fold, F.lit(False)).alias("held_out"), "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", none)).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", none)).alias("base_score"), "score")
