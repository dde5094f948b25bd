"""Comparison of whole tables by digests of key ranges."""

from __future__ import annotations

import random
from collections import Counter

from ordermart.operators.comparison import differing_ranges, differing_rows

SCHEMA = "id bigint, name string, amount double"


def _rows(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.choice([None, *range(60)]), rng.choice([None, "", "a", "b"]), rng.choice([None, 0.0, 1.5])) for _ in range(n)]


def test_differing_rows_equal_brute_force(spark):
    for seed, (n, m) in enumerate([(400, 380), (0, 5), (5, 0), (0, 0)]):
        shared = _rows(9, min(n, m) // 2)
        left, right = shared + _rows(seed, n - len(shared)), shared[::-1] + _rows(seed + 50, m - len(shared))
        found = differing_rows(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), ["id"], ranges=16).collect()
        a, b = Counter(left), Counter(right)
        expected = {(*r, "left", k) for r, k in (a - b).items()} | {(*r, "right", k) for r, k in (b - a).items()}
        assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_one_altered_row_leaves_one_range(spark):
    rows = [(i, "x", None) for i in range(5000)]
    altered = [*rows[:4321], (4321, None, None), *rows[4322:]]
    left, right = (spark.createDataFrame(x, SCHEMA) for x in (rows, altered))
    assert differing_ranges(left, left.orderBy("name", "id"), ["id"]).count() == 0
    assert differing_ranges(left, right, ["id"]).count() == 1
    assert {(r.id, r.name, r.more_in, r.copies) for r in differing_rows(left, right, ["id"]).collect()} == {
        (4321, "x", "left", 1), (4321, None, "right", 1)}


def test_every_missing_row_of_a_large_table_has_its_own_range(spark):
    table = spark.range(1 << 19)
    missing = -(-(1 << 19) // 50)
    assert differing_ranges(table, table.where("id % 50 <> 0"), ["id"]).count() > 0.99 * missing
