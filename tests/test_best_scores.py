"""Best scores of a factor model against scoring every pair."""

from __future__ import annotations

import numpy as np

from ordermart.functions.best_scores import best_new_scores


def test_best_scores_equal_those_of_all_pairs(spark):
    # Factors and purchases are made up for the test. Customer 0 has bought nearly everything.
    rng = np.random.default_rng(3)
    users = rng.normal(size=(60, 4)).astype(np.float32)
    items = (rng.normal(size=(300, 4)) * rng.pareto(2, size=(300, 1))).astype(np.float32)
    bought = {(0, i) for i in range(297)} | {(int(u), int(i)) for u, i in zip(rng.integers(1, 60, 900), rng.integers(0, 300, 900))}

    def table(factors):
        return spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(factors)], "id int, features array<float>")

    found = best_new_scores(table(users), table(items), spark.createDataFrame(sorted(bought), "user int, item int"), 5, block=16).collect()
    scores = users.astype(float) @ items.astype(float).T
    expected = {(u, rank, i) for u in range(60) for rank, i in enumerate(
        sorted((i for i in range(300) if (u, i) not in bought), key=lambda i: -scores[u, i])[:5], 1)}
    assert {(r.user, r["rank"], r.item) for r in found} == expected
    assert len(found) == 59 * 5 + 3
