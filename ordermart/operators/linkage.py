"""Records of one person under several ids.

Two records are compared attribute by attribute: equal, one edit apart,
different or not comparable because one is missing. How much each outcome
says is learned from the records themselves by expectation maximisation:
outcomes that are common among matches and rare among strangers count most.

Only pairs that agree in one contact attribute and in the start or end of the
name, or in two contact attributes, are compared. What strangers have in
common is not sampled. It follows from how often each value occurs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.storage import stored
from ordermart.operators.keys import deletions

DIFFERENT, CLOSE, EQUAL = range(3)
MISSING = -1
NAME_PART = 3


def _block_keys(name: str, contacts: list[str]) -> Column:
    """Hashes of the combinations of which two records must have one in common."""
    parts = [F.left(F.col(name), F.lit(NAME_PART)), F.right(F.col(name), F.lit(NAME_PART))]
    keys = [(f"{c}{i}", F.col(c), part) for c in contacts for i, part in enumerate(parts)]
    keys += [(a + b, F.col(a), F.col(b)) for a, b in combinations(contacts, 2)]
    return F.array_distinct(F.array_compact(F.array(*[
        F.when(x.isNotNull() & y.isNotNull(), F.xxhash64(F.lit(kind), x, y)) for kind, x, y in keys])))


def candidate_pairs(records: DataFrame, name: str, contacts: list[str]) -> DataFrame:
    """(id_a, id_b, one outcome for each attribute) of all pairs worth
    comparing. A pair is formed only under the smallest key that both have."""
    attributes = [name, *contacts]
    keyed = stored(records.withColumn("keys", _block_keys(name, contacts)))
    sides = [keyed.select(F.explode("keys").alias("key"), F.struct("id", "keys", *attributes).alias(side)) for side in "ab"]
    pairs = sides[0].join(sides[1], "key").where(
        (F.col("a.id") < F.col("b.id")) & (F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("key")))

    def outcome(c: str) -> Column:
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(F.levenshtein(a, b, 1) >= 0, CLOSE).otherwise(DIFFERENT)

    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), *[outcome(c).alias(c) for c in attributes])


def outcome_counts(records: DataFrame, attribute: str) -> np.ndarray:
    """Number of pairs of all records whose values are different, close and
    equal, without forming the pairs. Close values are counted by the texts
    left when one character is taken out of each."""
    values = records.where(F.col(attribute).isNotNull()).groupBy(F.col(attribute).alias("value")).agg(F.count("*").cast("double").alias("n"))
    filled, equal = values.agg(F.sum("n"), F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()
    shared = values.select(F.explode(deletions(F.col("value"))).alias("variant"), "n").groupBy("variant").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    close = shared.agg(F.sum((F.col("n") * F.col("n") - F.col("squares")) / 2)).first()[0]
    filled, equal, close = filled or 0, equal or 0, close or 0
    return np.array([max(filled * (filled - 1) / 2 - equal - close, 0), close, equal])


def match_probabilities(patterns: np.ndarray, pairs: np.ndarray, everyone: np.ndarray, n_pairs: float, rounds: int = 100) -> np.ndarray:
    """Probability that a pair with each pattern of outcomes is one person.

    ``pairs`` has the number of compared pairs with each pattern, ``everyone`` per
    attribute the outcomes among all ``n_pairs`` pairs. Pairs that were not
    compared are strangers. Begins by trusting equal values."""
    among_matches = np.tile([0.1, 0.2, 0.7], (len(everyone), 1))
    found = np.full(len(pairs), 0.5)
    for _ in range(rounds):
        matches = (found * pairs).sum()
        log_odds = np.full(len(pairs), np.log((matches + 0.5) / (n_pairs - matches + 0.5)))
        for i, total in enumerate(everyone):
            held = np.array([(found * pairs)[patterns[:, i] == level].sum() for level in range(3)])
            strangers = np.maximum(total - held, 0) + 0.5
            weights = np.log(among_matches[i]) - np.log(strangers / strangers.sum())
            log_odds += np.where(patterns[:, i] == MISSING, 0.0, weights[patterns[:, i]])
        found = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        for i in range(len(everyone)):
            held = np.array([(found * pairs)[patterns[:, i] == level].sum() for level in range(3)]) + 0.1
            among_matches[i] = held / held.sum()
    return found


def link_records(records: DataFrame, id_column: str, name: str, contacts: list[str], min_probability: float = 0.5) -> DataFrame:
    """(id_a, id_b, p_match) of all pairs of records that are one person with
    at least ``min_probability``; id_a comes first in code point order.

    ``records`` has one row per id; rows without an id are left out. Letter
    case and surrounding spaces do not count, and an empty text is missing. A
    contact value that very many records share, such as a switchboard's
    number, should be NULL, since all its holders with similar names are compared."""
    attributes = [name, *contacts]
    plain = records.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), *[F.nullif(F.lower(F.trim(c)), F.lit("")).alias(c) for c in attributes])
    plain = stored(plain)
    pairs = stored(candidate_pairs(plain, name, contacts))
    # At most four outcomes for each attribute, whatever the number of records.
    seen = pairs.groupBy(*attributes).count().collect()
    if not seen:
        return pairs.select("id_a", "id_b", F.lit(0.0).alias("p_match"))
    table, n = np.array([tuple(r) for r in seen], dtype=float), plain.count()
    patterns = table[:, :-1].astype(int)
    found = match_probabilities(patterns, table[:, -1], np.array([outcome_counts(plain, c) for c in attributes]), n * (n - 1) / 2)
    rows = [(*map(int, p), float(q)) for p, q in zip(patterns, found) if q >= min_probability]
    judged = records.sparkSession.createDataFrame(rows, ", ".join(f"`{c}` int" for c in attributes) + ", p_match double")
    return pairs.join(F.broadcast(judged), attributes).select("id_a", "id_b", "p_match")
