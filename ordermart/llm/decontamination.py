"""Benchmark passages in training documents: find them, take them out.

Each Arrow batch of documents is a shard with an FM-index of its own. Words
are numbered by the vocabulary of the benchmark; a word that no test phrase
has ends a passage, and passages too short for any phrase are not indexed.
Every window of consecutive benchmark words is searched backwards in the
index, its occurrences are located, and overlapping ones merge to spans.

A large benchmark is searched one group of items at a time. Each pass adds
its hits, a bit for every word, to those of the passes before it, so words
that several groups hit count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from ordermart.functions.storage import stored
from ordermart.llm.phrase_index import PhraseIndex
from ordermart.llm.text import ALPHANUMERIC, SpanHasher, by_position, slices, spans, unused_name

SHARD_BYTES = 4 << 20


def _phrases(rows: list[tuple], window: int):
    """Vocabulary (sorted word hashes), and by phrase length the phrases as
    word numbers with the item each belongs to."""
    hasher, hashes = SpanHasher(fold_case=True), []
    for _, text in rows:
        data = np.frombuffer((text or "").encode(), np.uint8)
        starts, ends, _ = spans(data, np.array([0, len(data)]), ALPHANUMERIC)
        hashes.append(hasher(data, starts, ends))
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    by_length: dict[int, tuple[list, list]] = {}
    for item, words in enumerate(hashes):
        length = min(window, len(words))
        if length:
            found, items = by_length.setdefault(length, ([], []))
            numbers = np.searchsorted(vocabulary, words) + 1
            found.append(np.lib.stride_tricks.sliding_window_view(numbers, length))
            items.append(np.full(len(words) - length + 1, item))
    return vocabulary, [(np.concatenate(p), np.concatenate(i)) for p, i in by_length.values()]


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    kept, at = [], 0
    for a, b in zip(starts.tolist(), ends.tolist()):
        kept.append(text[at:a])
        at = b
    return b"".join([*kept, text[at:]])


def _shards(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about SHARD_BYTES of text, for which one index is built."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        shard = np.cumsum(sizes, dtype=np.int64) // SHARD_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]))


def _finder(model, text: int, resumed: bool, result: str, names_out: list[str]):
    """Search one group of phrases in column number ``text``. If ``resumed``,
    the last two columns hold the hits and items of earlier groups. The
    ``result`` is "marks" (all columns, then hits and items), "counts" (the
    first column, words, hit words and items) or "clean" (all columns, the
    text without hit words)."""

    def occurrences(numbers: np.ndarray, first: np.ndarray, phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of every phrase occurrence in a shard.
        ``numbers`` has a word number or 0 per word, ``first`` the rows' first words."""
        shortest = min((p.shape[1] for p, _ in phrases), default=1)
        inside = numbers > 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = first[(first > 0) & (first < len(numbers))]
        opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
        a, b = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        a, b = a[b - a >= shortest], b[b - a >= shortest]
        none = np.zeros(0, np.int64)
        if not len(a):
            return none, none, none
        # Passages side by side, each with one separator after it.
        size = b - a + 1
        shift = np.repeat(a - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        word = np.arange(len(shift)) + shift
        symbols = np.where(word == np.repeat(b, size), 0, numbers[np.minimum(word, len(numbers) - 1)])
        index = PhraseIndex(symbols)
        found = []
        for wanted, items in phrases:
            low, high = index.search(wanted)
            count = high - low
            suffixes = np.arange(count.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
            at = word[index.locate(suffixes)]
            found.append((at, np.full(len(at), wanted.shape[1]), np.repeat(items, count)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, phrases, names = model.value
        hasher = SpanHasher(fold_case=True)
        for batch in _shards(by_position(batches), text):
            numbers, firsts, places, total = [], [np.zeros(1, np.int64)], [], 0
            for _, data, offsets in slices(iter([batch]), str(text)):
                starts, ends, first = spans(data, offsets, ALPHANUMERIC)
                words = hasher(data, starts, ends)
                at = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
                known = vocabulary[at] == words if len(vocabulary) else np.zeros(len(words), bool)
                numbers.append(np.where(known, at + 1, 0).astype(np.int32))
                firsts.append(first[1:] + total)
                total += len(words)
                if result == "clean":
                    row = np.repeat(offsets[:-1], np.diff(first))
                    places.append((starts - row, ends - row))
            if not len(batch):
                continue
            first, numbers = np.concatenate(firsts), np.concatenate(numbers)
            at, length, item = occurrences(numbers, first, phrases)
            cover = np.bincount(at, minlength=total + 1) - np.bincount(at + length, minlength=total + 1)
            hit = np.cumsum(cover)[:total] > 0
            row = np.searchsorted(first, at, side="right") - 1
            items: list[set] = [set() for _ in range(len(batch))]
            for r, i in np.unique(np.stack([row, item]), axis=1).T.tolist():
                if names[i] is not None:
                    items[r].add(names[i])
            columns = batch.columns
            if resumed:
                *columns, marks, earlier = columns
                for r, (bits, more) in enumerate(zip(marks.to_pylist(), earlier.to_pylist())):
                    hit[first[r]:first[r + 1]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=first[r + 1] - first[r]).astype(bool)
                    items[r].update(more)
            n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[first])
            listed = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
            if result == "marks":
                out = [*columns, pa.array([np.packbits(hit[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()), listed]
            elif result == "counts":
                out = [columns[0], pa.array(np.diff(first), pa.int64()), pa.array(n_hit, pa.int64()), listed]
            else:
                starts, ends = (np.concatenate(x) for x in zip(*places))
                texts = columns[text].to_pylist()
                for r in np.flatnonzero(n_hit).tolist():
                    own = slice(first[r], first[r + 1])
                    edge = np.diff(np.concatenate([[0], hit[own].astype(np.int8), [0]]))
                    texts[r] = _cut(texts[r].encode(), starts[own][edge[:-1] == 1], ends[own][edge[1:] == -1]).decode()
                out = [*columns[:text], pa.array(texts, columns[text].type), *columns[text + 1:]]
            yield pa.RecordBatch.from_arrays(out, names_out)

    return find


def _item_groups(benchmark: DataFrame, item_id: str, item_text: str, group_bytes: int) -> Iterator[list[tuple]]:
    """Consecutive items with at most ``group_bytes`` of text together; always at least one group."""
    group, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), item_text).toLocalIterator():
        own = len((row[1] or "").encode())
        if group and size + own > group_bytes:
            yield group
            group, size = [], 0
        group.append(tuple(row))
        size += own
    yield group


def _searched(docs: DataFrame, text: str, groups: Iterator[list[tuple]], window: int, result: str, schema: StructType) -> DataFrame:
    context, place, found = docs.sparkSession.sparkContext, docs.columns.index(text), docs
    marked = StructType([*docs.schema, StructField(unused_name(docs, "hit_words"), BinaryType()),
                         StructField(unused_name(docs, "hit_items"), ArrayType(StringType()))])
    group, resumed = next(groups), False
    while group is not None:
        following = next(groups, None)
        model = context.broadcast((*_phrases(group, window), [r[0] for r in group]))
        if following is None:
            return found.mapInArrow(_finder(model, place, resumed, result, schema.names), schema)
        found = stored(found.mapInArrow(_finder(model, place, resumed, "marks", marked.names), marked))
        group, resumed = following, True


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = 10, group_bytes: int = 32 << 20) -> DataFrame:
    """Per document: its id, ``n_words``, ``n_hit`` (words inside an
    occurrence of a benchmark phrase) and ``items``, the sorted ids of the
    items they come from, as text.

    Words are runs of ASCII letters and digits and of characters beyond
    ASCII; ASCII capitals count as small letters. An item's phrases are its
    runs of ``window`` words; a shorter item is one phrase, an item without
    words none. A null text has no words.

    Every worker holds ``group_bytes`` of benchmark text at a time; a larger
    benchmark takes more passes over the documents."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    schema = StructType([StructField(id_column, source.schema["id"].dataType), StructField("n_words", LongType()), StructField("n_hit", LongType()),
                         StructField("items", ArrayType(StringType()))])
    return _searched(source, "text", _item_groups(benchmark, item_id, item_text, group_bytes), window, "counts", schema)


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                              window: int = 10, group_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with the words that ``benchmark_hits`` counts, and what stands
    between them, cut out of the text. All rows and all other columns stay."""
    return _searched(docs, text, _item_groups(benchmark, item_id, item_text, group_bytes), window, "clean", docs.schema)
