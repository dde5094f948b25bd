"""Similar sets, vector clusters and lexical search against brute-force versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermart.llm import clustering, lexical_search
from ordermart.llm.clustering import cluster_vectors
from ordermart.llm.lexical_search import rank_documents
from ordermart.llm.similar_sets import similar_groups
from ordermart.llm.sketching import shingle_sets, sketches
from ordermart.llm.text import SpanHasher

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
# The last columns have names that the operators use inside.
DOCS = "doc_id long, text string, id long, entry long, query long, score long, `size` int"
ODD = [None, "", " \t\n", "one", "ONE", "one one", "Ünï cödé Ünï", "a-b a_b 12", "x" * 700_000, "long " * 150_000]


def _docs(spark, texts):
    rows = [(i, t, 7, 7, 7, 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:6] + [(None, t, 7, 7, 7, 7, 7) for t in texts[-2:]], DOCS).repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def _edited(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(1000)}"
    return " ".join(out)


def test_groups_of_similar_sets_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for size in (12, 40, 90):
        base = [f"w{rng.randrange(300)}" for _ in range(size)]
        texts += [_edited(rng, base, rng.randrange(0, size // 8 + 1)) for _ in range(40)]
    sets = []
    for text in texts:
        words = _words(text)
        sets.append(frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    expected = {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    found = similar_groups(_docs(spark, texts)).collect()
    assert len(found) == len(texts) + 8
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == expected
    assert Counter(r["component_id"] for r in found if r["doc_id"] is None) == Counter(group[-2:])


def test_sketches_fill_and_agree_as_often_as_sets_overlap():
    data = " ".join(f"w{i}" for i in range(400)).encode() + " ".join(f"w{i}" for i in range(50, 450)).encode() + b"lone"
    cut = len(" ".join(f"w{i}" for i in range(400)))
    offsets = np.array([0, cut, len(data) - 4, len(data)])
    elements, bounds = shingle_sets(np.frombuffer(data, np.uint8), offsets, SpanHasher(fold_case=True), 2)
    assert np.diff(bounds).tolist() == [399, 399, 1]
    table = sketches(elements, bounds, 600)
    assert (table != np.uint64(2 ** 64 - 1)).all()
    assert abs((table[0] == table[1]).mean() - 349 / 449) < 0.06


def _clusters(rows, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]
    for step in range(rounds + 1):
        nearest = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, v in kept]
        for j in range(len(centres) if step < rounds else 0):
            own = [v for (_, v), (_, n) in zip(kept, nearest) if n == j]
            centres[j] = [sum(x) // len(own) for x in zip(*own)] if own else centres[j]
    return {(i, n, d) for (i, _), (d, n) in zip(kept, nearest)}, [tuple(c) for c in centres]


@pytest.mark.parametrize("k", [1, 2, 7, 500])
def test_clusters_equal_plain_k_means(spark, k):
    rng = random.Random(k)
    rows = [(i, [round(rng.gauss(i % 3, 0.4), 1) for _ in range(4)]) for i in range(150)]
    rows += [(200, [0.0] * 4), (201, [0.0] * 4), (202, None), (203, [1.0] * 3), (204, [1.0, None, 1.0, 1.0]), (205, [math.nan] * 4),
             (206, [math.inf] * 4), (207, [1e300] * 4), (208, [])]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, point int, first int").repartition(3)
    assigned, centroids = cluster_vectors(vectors, clusters=k, rounds=3, size=4)
    expected, centres = _clusters([r for r in rows if r[0] != 207], k, 3)
    assert {tuple(r) for r in assigned.collect()} == expected
    found = centroids.orderBy("cluster").collect()
    assert [tuple(r["centroid"]) for r in found] == centres
    assert sum(r["inertia"] for r in found) == sum(d for *_, d in expected)


def _ranking(texts, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = {i: Counter(term.findall((t or "").translate(LOWER))) for i, t in enumerate(texts)}
    held = {i: c for i, c in held.items() if c}
    size, total = len(held), sum(sum(c.values()) for c in held.values())
    having = Counter(w for c in held.values() for w in c)
    out = set()
    for name, text in queries:
        scores = []
        for i, c in held.items():
            m = 75 + 25 * sum(c.values()) * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * having[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m))
                        for w in term.findall((text or "").translate(LOWER)) if w in c)
            if score:
                scores.append((-score, i))
        out |= {(name, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("cells, exact", [(1 << 20, 2 ** 53), (200, 2 ** 37)])
def test_ranking_equals_plain_scores(spark, monkeypatch, cells, exact):
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", cells)
    monkeypatch.setattr(lexical_search, "EXACT", exact)
    rng = random.Random(5)
    texts = ODD + [" ".join(f"w{int(rng.expovariate(0.1))}" for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    texts += [texts[20]] * 30  # more equal scores than places
    queries = [(1, texts[20]), (2, None), (3, "none-such"), (4, "W1 w1 w2, w30"), (5, "long one"), (6, "")]
    docs = spark.createDataFrame([(i, t, 7, 7) for i, t in enumerate(texts)], "doc_id long, text string, score long, query long").repartition(3)
    found = rank_documents(docs, spark.createDataFrame(queries, "item_id long, text string"), k=10)
    assert {tuple(r) for r in found.collect()} == _ranking(texts, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert similar_groups(docs).isEmpty()
    assert rank_documents(docs, spark.createDataFrame([(1, "a")], "item_id long, text string")).isEmpty()
    assert rank_documents(_docs(spark, ODD[:6]), spark.createDataFrame([], "item_id long, text string")).isEmpty()
    assigned, centroids = clustering.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert assigned.isEmpty() and centroids.isEmpty()
