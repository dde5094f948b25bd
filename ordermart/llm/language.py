"""Language identification by prediction by partial matching.

Each language has a context tree: how often each byte followed the two
bytes before it, the one before it, or none. A byte that a context has not
seen costs the context's escape probability and is looked up in the shorter
context. The trees are counted once and then frozen, so every text is
measured by the same statistics: its language is the one whose tree encodes
the whole text in the fewest bits.

Bytes are ASCII letters without case, one symbol for all other ASCII
characters, and the bytes of characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import by_position, hash_fold, slices

_BYTES = np.arange(256)
#: Symbol of each byte: 0 for ASCII characters that are no letters.
SYMBOL = np.where(_BYTES >= 0x80, _BYTES - 0x80 + 27, 0)
SYMBOL[0x61:0x7B] = SYMBOL[0x41:0x5B] = np.arange(1, 27)
SIZE = int(SYMBOL.max()) + 1
NONE = "und"


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of (two symbols before, symbol) at every byte; each text starts after two zeros."""
    now = SYMBOL[data]
    one, two = np.concatenate([[0], now[:-1]]), np.concatenate([[0, 0], now])[:len(now)]
    starts = offsets[:-1][offsets[1:] > offsets[:-1]]
    one[starts] = two[starts] = 0
    two[np.minimum(starts + 1, len(now) - 1)] = 0
    return (two * SIZE + one) * SIZE + now


def _count(languages: list[str]):
    number = {x: i for i, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            own = np.array([number[x] for x in rows.column(0).to_pylist()], np.int64)
            keys, counts = np.unique(np.repeat(own, np.diff(offsets)) * SIZE ** 3 + _grams(data, offsets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["gram", "n"])

    return count


class ContextTrees:
    """Frozen log2 probabilities of every language, row by row for the grams
    that any language has seen, and the parts for those that none has."""

    def __init__(self, languages: list[str], keys: np.ndarray, counts: np.ndarray):
        self.languages = languages
        n = len(languages)
        grams = np.unique(keys % SIZE ** 3)
        seen = np.zeros((len(grams), n))
        seen[np.searchsorted(grams, keys % SIZE ** 3), keys // SIZE ** 3] = counts
        short = np.zeros((SIZE * SIZE, n))
        np.add.at(short, grams % SIZE ** 2, seen)
        single = short.reshape(SIZE, SIZE, n).sum(axis=0)

        base = self._blend(single[None], np.full((1, SIZE, n), 1 / SIZE))[0][0]
        pairs, _ = self._blend(short.reshape(SIZE, SIZE, n), np.broadcast_to(base, (SIZE, SIZE, n)))
        pairs = pairs.reshape(SIZE * SIZE, n)
        context = grams // SIZE
        total, kinds = np.zeros((SIZE * SIZE, n)), np.zeros((SIZE * SIZE, n))
        np.add.at(total, context, seen)
        np.add.at(kinds, context, seen > 0)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
        known = np.where(seen > 0, seen / np.maximum(total + kinds, 1)[context], escape[context] * pairs[grams % SIZE ** 2])
        self.row = np.full(SIZE ** 3, -1, np.int32)
        self.row[grams] = np.arange(len(grams))
        self.known, self.escape, self.pairs = (np.log2(x).astype(np.float32) for x in (known, escape, pairs))

    @staticmethod
    def _blend(counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of (context, symbol, language): the context's own
        where it has seen the symbol, else its escape times the shorter one's."""
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
        return np.where(counts > 0, counts / np.maximum(total + kinds, 1), escape * shorter), escape

    @classmethod
    def restored(cls, parts: dict) -> "ContextTrees":
        """Trees from their parts, ``vars(trees)``. Plain arrays travel to workers that lack this package."""
        trees = cls.__new__(cls)
        vars(trees).update(parts)
        return trees

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text."""
        bits = np.zeros((len(offsets) - 1, len(self.languages)))
        if not len(data):
            return bits
        grams = _grams(data, offsets)
        row = self.row[grams]
        logs = self.known[row]
        new = np.flatnonzero(row < 0)
        logs[new] = self.escape[grams[new] // SIZE] + self.pairs[grams[new] % SIZE ** 2]
        filled = offsets[1:] > offsets[:-1]
        bits[filled] = -np.add.reduceat(logs, offsets[:-1][filled], axis=0, dtype=np.float64)
        return bits


def _languages(trees: ContextTrees | None, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language and score of every text."""
    letters = np.add.reduceat(np.concatenate([(SYMBOL[data] > 0) & (data < 0x80), [False]]).astype(np.int64), offsets[:-1])
    letters[offsets[1:] == offsets[:-1]] = 0
    written = letters > 0
    for i in np.flatnonzero(~written & (offsets[1:] > offsets[:-1])):
        written[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode()))
    if trees is None:
        return [NONE] * len(written), np.zeros(len(written))
    bits = trees.code_lengths(data, offsets)
    best = bits.argmin(axis=1)
    score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
    return [trees.languages[b] if w else NONE for b, w in zip(best, written)], np.where(written, score, 0.0)


def _identifier(model):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = ContextTrees.restored(model.value) if model.value else None
        for rows, data, offsets in slices(batches):
            names, score = _languages(trees, data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(names, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    return identify


def _keeper(model, columns: list[str], text: str, min_score: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = ContextTrees.restored(model.value)
        for rows, data, offsets in slices(by_position(batches), str(columns.index(text))):
            names, score = _languages(trees, data, offsets)
            kept = rows.filter(pa.array((np.array(names) != NONE) & (score >= min_score)))
            yield pa.RecordBatch.from_arrays(kept.columns, columns)

    return keep


def train_context_trees(labelled: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id",
                        sample_docs: int = 4000) -> ContextTrees | None:
    """Count the trees from about ``sample_docs`` texts of each language,
    chosen by a hash of their id. Rows without text or language are left
    out; None if no row is left."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample_docs / sizes[name]))])
    chosen = rows.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20))
    counts = chosen.select(F.col(lang).alias("lang"), F.col(text).alias("text")).mapInArrow(_count(languages), "gram bigint, n bigint")
    table = counts.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    if table.empty:
        return None
    return ContextTrees(languages, table["gram"].to_numpy(np.int64), table["n"].to_numpy(np.int64))


def identify_languages(docs: DataFrame, trees: ContextTrees | None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``lang_pred`` and ``score``, the probability of
    that language if all are equally likely before the text is read.
    ``und`` with score 0 for null texts and texts without any letter, or if
    there are no trees."""
    model = docs.sparkSession.sparkContext.broadcast(vars(trees) if trees else None)
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    found = source.mapInArrow(_identifier(model), f"id {source.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_column)


def held_out_languages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang",
                       folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """``identify_languages`` for all rows with trees from the rows outside
    ``held_out_fold``, and ``held_out`` to tell them apart. A row without an
    id is in no fold: nothing is learned from it, and its ``held_out`` is null."""
    fold = hash_fold(id_column, folds)
    trees = train_context_trees(docs.where(fold != held_out_fold), text, lang, id_column)
    found = identify_languages(docs, trees, id_column, text)
    return found.select(id_column, (fold == held_out_fold).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang",
                    min_score: float = 0.5, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """``docs`` without rows whose language can't be told: no letters, or no
    language that is likelier than all others together. If no labelled text
    is there to learn from, every row with a letter stays."""
    trees = train_context_trees(docs.where(hash_fold(id_column, folds) != held_out_fold), text, lang, id_column)
    if trees is None:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    model = docs.sparkSession.sparkContext.broadcast(vars(trees))
    return docs.mapInArrow(_keeper(model, docs.columns, text, min_score), docs.schema)
