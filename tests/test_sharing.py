"""Order lines without personal data, and records of one person under several ids."""

from __future__ import annotations

import hashlib
import hmac
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart.operators.linkage import CLOSE, EQUAL, link_records, outcome_counts
from ordermart.operators.sharing import PROFILE, pseudonym, shareable_order_lines
from ordermart.plans.frames import MartFrames


@pytest.mark.parametrize("secret", ["k", "made-up secret " * 9])
def test_pseudonym_is_hmac(spark, secret):
    names = ["", "AB-1", "ő\n"]
    rows = spark.createDataFrame([(n,) for n in [*names, None]], "v string").select("v", pseudonym(F.col("v"), secret).alias("k")).collect()
    assert {r.v: r.k for r in rows} == {n: hmac.new(secret.encode(), n.encode(), hashlib.sha256).hexdigest() for n in names} | {None: None}


def test_secret_is_needed():
    with pytest.raises(ValueError):
        pseudonym(None, "")


def _blur(lines, fewest):
    """Profiles to show, worked out line by line."""
    def customers(shown):
        found = defaultdict(set)
        for (customer, _), s in zip(lines, shown):
            found[s].add(customer)
        return found

    shown = [p for _, p in lines]
    found = customers(shown)
    shown = [s if len(found[s]) >= fewest else (s[0], None, s[2]) for s in shown]
    found = customers(shown)
    return [s if len(found[s]) >= fewest else (None,) * 3 for s in shown]


@pytest.mark.parametrize("fewest", [2, 10])
def test_rare_profiles_are_blurred(spark, small_dir, fewest):
    fact = MartFrames.from_folder(spark, small_dir).fact.checkpoint()
    out = shareable_order_lines(fact, "made up", fewest)
    columns = ["customer_id", *PROFILE, "order_date", "product_id", "quantity", "price", "profit"]
    rows = fact.select(*columns).collect()
    expected = sorted(((hmac.new(b"made up", r.customer_id.encode(), hashlib.sha256).hexdigest(), *p, r.order_date and r.order_date.replace(day=1), *r[5:])
                       for r, p in zip(rows, _blur([(r.customer_id, tuple(r[1:4])) for r in rows], fewest))), key=str)
    got = out.select("customer_key", *PROFILE, "month", "product_id", "quantity", "price", "profit").collect()
    assert sorted(map(tuple, got), key=str) == expected
    assert not {"customer_id", "customer_name", "email", "phone", "address", "city", "postal_code"} & set(out.columns)


# Made-up people.
PEOPLE = [(f"{i:03d}", f"{a}{i % 7}n {b}{i}son", f"{a}{i}@example.com", f"0{i * 7919 % 100000:05d}{i:03d}", f"{i} {b} Road")
          for i, (a, b) in enumerate([(a, b) for a in ("mar", "jon", "pet", "lis", "tor") for b in ("Ander", "Berg", "Carl", "Dani")] * 5)]
SCHEMA = "id string, name string, email string, phone string, address string"


def test_people_with_two_ids_are_linked(spark):
    again = [(f"{i}x", n[0] + n[2:], None, p[:-1], a) if k % 2 else (f"{i}x", n.upper(), f" {e}", "", None)
             for k, (i, n, e, p, a) in enumerate(PEOPLE)]
    # Two strangers who share a phone stay apart.
    strangers = [("s1", "Ulf Xander", "u@example.com", "555000111", "9 Shared Road"), ("s2", "Ulrika Quist", None, "555000111", None)]
    rows = PEOPLE + again + strangers + [(None, "No Id", None, "1", "x")]
    found = link_records(spark.createDataFrame(rows, SCHEMA), "id", "name", ["email", "phone", "address"]).collect()
    assert sorted((r.id_a, r.id_b) for r in found) == [(p[0], f"{p[0]}x") for p in PEOPLE]
    assert all(0.5 <= r.p_match <= 1 for r in found)


def test_nothing_to_link(spark):
    for rows in ([], [("a", None, None, None, None), ("b", "", "", "", "")]):
        assert link_records(spark.createDataFrame(rows, SCHEMA), "id", "name", ["email", "phone"]).collect() == []


def test_pairs_of_strangers_are_counted(spark):
    values = ["abc", "abc", "abd", "ab", "xyz", None, "xyz", "xyz"]
    got = outcome_counts(spark.createDataFrame([(v,) for v in values], "v string"), "v")
    # Equal: one pair of abc and three of xyz. Close: abc-abd and abc-ab twice each, abd-ab.
    assert got[EQUAL] == 4 and got[CLOSE] == 5 and got.sum() == 21
