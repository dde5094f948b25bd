"""Ranked lexical search by dense blocked matrix products.

The terms of the queries are the vocabulary; no other term can add to a
score. A tile of documents becomes a dense matrix of term impacts, a block
of queries a dense matrix of term weights, and one product of the two gives
all their scores. Weights and impacts are whole numbers, and the vocabulary
is cut where a partial sum could pass 2**53, so doubles hold every sum
exactly. Each task keeps the best documents of each query, equal scores by
id, and the tasks' lists are merged in two steps.

Two passes read the documents: one counts terms for the weights, one scores.
Queries are taken a block at a time, so their number is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.storage import stored
from ordermart.llm.text import ALPHANUMERIC, SpanHasher, slices, spans

#: Largest whole number up to which doubles hold every one.
EXACT = 2 ** 53
#: An impact is a share of this, so it stays below it.
IMPACT = 1_000_000
#: Cells of the weight matrix, queries by terms, that one pass may have.
BLOCK_CELLS = 8 << 20
#: Documents of one tile.
TILE = 2048
#: Query lists that are merged first, so that no task gets all of a query's.
SPREAD = 64


def _counter(vocabulary):
    """Per task: filled documents, their terms, and documents that hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, hasher = vocabulary.value, SpanHasher(fold_case=True)
        held, filled, total = np.zeros(len(words), np.int64), 0, 0
        for _, data, offsets in slices(batches):
            rows, terms, sizes = _terms(data, offsets, hasher, words)
            filled += int((sizes > 0).sum())
            total += int(sizes.sum())
            held += np.bincount(np.unique(rows * len(words) + terms) % max(len(words), 1), minlength=len(words))
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *found.tolist()], pa.int64()), pa.array([filled, total, *held[found].tolist()], pa.int64())],
                                         ["term", "n"])

    return count


def _terms(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and vocabulary number of every known term of a slice, and the number of all terms of each row."""
    starts, ends, first = spans(data, offsets, ALPHANUMERIC)
    sizes = np.diff(first)
    if not len(vocabulary) or not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), sizes
    words = hasher(data, starts, ends)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[at] == words
    return np.repeat(np.arange(len(sizes)), sizes)[known], at[known], sizes


def _damping(sizes: np.ndarray, filled: int, total: int) -> np.ndarray:
    """How much a document's length lowers its impacts: 100 at the average length."""
    if int(sizes.max(initial=0)) * filled < 2 ** 63 // 25:
        return 75 + 25 * sizes * filled // max(total, 1)
    return np.array([75 + 25 * int(n) * filled // total for n in sizes], np.int64)


def _vocabulary_cuts(weights: np.ndarray) -> list[int]:
    """Ends of vocabulary tiles in which no query's score can pass 2**53. ``weights``: queries by terms."""
    cuts, held = [0], np.zeros(len(weights))
    for term, column in enumerate(weights.T):
        held += column * IMPACT
        if held.max(initial=0) >= EXACT:
            cuts.append(term)
            held = column * IMPACT
    return [*cuts, weights.shape[1]]


def _best(found: pa.Table, k: int) -> pa.Table:
    """The first ``k`` rows of every query by falling score, then rising id, nulls last."""
    found = found.take(pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("id", "ascending")]))
    query = found["query"].to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < k))


def _scorer(model, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, cuts, filled, total = model.value
        hasher, floor, best = SpanHasher(fold_case=True), np.zeros(len(weights), np.int64), None
        for rows, data, offsets in slices(batches):
            row, term, sizes = _terms(data, offsets, hasher, vocabulary)
            damping = _damping(sizes, filled, total)
            cell, times = np.unique(row * max(len(vocabulary), 1) + term, return_counts=True)
            row, term = np.divmod(cell, max(len(vocabulary), 1))
            impact = 1_000_000_000 * times // (1000 * times + 12 * damping[row])
            for start in range(0, len(sizes), TILE):
                a, b = np.searchsorted(row, [start, start + TILE])
                if a == b:
                    continue
                used, column = np.unique(term[a:b], return_inverse=True)
                tile = np.zeros((min(TILE, len(sizes) - start), len(used)))
                tile[row[a:b] - start, column] = impact[a:b]
                scores, edges = np.zeros((len(weights), len(tile)), np.int64), np.searchsorted(used, cuts)
                for left, right in zip(edges[:-1], edges[1:]):
                    scores += (weights[:, used[left:right]] @ tile[:, left:right].T).astype(np.int64)
                # Scores below a query's k-th best so far can't come back; equal ones can, by their id.
                if len(tile) > k:
                    floor = np.maximum(floor, np.partition(scores, len(tile) - k, axis=1)[:, len(tile) - k])
                query, own = np.nonzero((scores >= floor[:, None]) & (scores > 0))
                if not len(query):
                    continue
                found = pa.table({"query": query, "id": rows.column(0).take(pa.array(own + start)), "score": scores[query, own]})
                best = _best(found if best is None else pa.concat_tables([best, found]), k)
                number = best["query"].to_numpy()
                last = np.flatnonzero(np.append(number[1:] != number[:-1], True))
                full = last[np.bincount(number, minlength=len(weights))[number[last]] == k]
                floor[number[full]] = np.maximum(floor[number[full]], best["score"].to_numpy()[full])
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return score


def _query_terms(text: str | None, hasher: SpanHasher) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends, _ = spans(data, np.array([0, len(data)]), ALPHANUMERIC)
    return hasher(data, starts, ends)


def _blocks(queries: DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Numbers and terms of consecutive queries that fit into one weight matrix; always at least one block."""
    hasher, numbers, terms, size = SpanHasher(fold_case=True), [], [], 0
    for row in queries.select("query", "text").toLocalIterator():
        own = _query_terms(row["text"], hasher)
        if numbers and (len(numbers) + 1) * (size + len(own)) > BLOCK_CELLS:
            yield numbers, terms
            numbers, terms, size = [], [], 0
        numbers.append(row["query"])
        terms.append(own)
        size += len(own)
    yield numbers, terms


def _search_block(docs: DataFrame, queries: list[int], terms: list[np.ndarray], k: int) -> DataFrame:
    """(query, id, score) of each task's best documents for a block of queries."""
    context = docs.sparkSession.sparkContext
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    counts = dict(docs.mapInArrow(_counter(context.broadcast(vocabulary)), "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    filled, total = counts.get(-2, 0), counts.get(-1, 0)
    held = np.array([counts.get(i, 0) for i in range(len(vocabulary))], np.float64)
    weight = np.floor(1000 * np.log((2 * filled + 2) / (2 * held + 1)))
    weights = np.zeros((len(queries), len(vocabulary)))
    for row, own in zip(weights, terms):
        np.add.at(row, np.searchsorted(vocabulary, own), 1)
    weights *= weight
    model = context.broadcast((vocabulary, weights, _vocabulary_cuts(weights), filled, total))
    id_type = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(_scorer(model, k), f"query bigint, id {id_type}, score bigint")
    numbers = F.array(*[F.lit(q).cast("bigint") for q in queries])
    return stored(found.withColumn("query", F.get(numbers, F.col("query").cast("int"))))


def rank_documents(docs: DataFrame, queries: DataFrame, id_column: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text", k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query:
    its id, ``rank`` from 1, the document's id and ``score``. Equal scores
    rank by ascending document id, null ids last.

    Terms are runs of ASCII letters and digits and of characters beyond
    ASCII; ASCII capitals count as small letters. A term weighs
    floor(1000 * ln((2N + 2) / (2 df + 1))) for N documents with terms, df of
    which hold it. Its impact in a document saturates with its occurrences
    and falls with the document's length. A term that a query repeats counts
    each time.

    A text without terms, null ones included, is never found and finds
    nothing. Each row of ``queries`` is a query of its own, so an id that
    stands twice gets two lists; repeated documents are ranked each."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("name"), F.col(query_text).alias("text")).withColumn("query", F.monotonically_increasing_id())
    asked = stored(asked)
    found = reduce(DataFrame.unionByName, [_search_block(source, numbers, terms, k) for numbers, terms in _blocks(asked)])
    order = [F.desc("score"), F.asc_nulls_last("id")]
    for keys in (["query", "share"], ["query"]):
        found = found.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(SPREAD)))
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    named = found.join(asked.select("query", "name"), "query")
    return named.select(F.col("name").alias(query_id), "rank", F.col("id").alias(id_column), "score")
