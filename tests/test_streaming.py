"""Streaming jobs over order files arriving in a folder."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermart.operators.landing import land_orders
from ordermart.plans.mart import Mart
from ordermart.sources.tables import read_table
from ordermart.streaming import orders as streams


def _wait_for_batch(query, batch_id: int, timeout: float = 120.0) -> None:
    deadline = time.time() + timeout
    while query.lastProgress is None or query.lastProgress["batchId"] < batch_id:
        assert time.time() < deadline, "stream made no progress"
        query.awaitTermination(0.05)


@pytest.fixture(scope="module")
def arrivals(spark, small_dir, tmp_path_factory):
    """sf0.001 orders written as files in landing order, one per half year."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    orders = read_table(spark, small_dir, "order_lines")
    half = F.year("landed_at") * 10 + (F.month("landed_at") > 6).cast("int")
    keys = [r[0] for r in orders.select(half.alias("h")).distinct().orderBy("h").collect()]
    for i, k in enumerate(keys):
        orders.where(half == k).coalesce(1).write.parquet(os.path.join(folder, f"arrival={i:03d}"))
    return folder + "/arrival=*", orders


def test_stream_landing_equals_batch_landing(spark, arrivals, scratch):
    source, orders = arrivals
    out = streams.stream_land_orders(spark, source, orders.schema, os.path.join(scratch, "t"),
                                     os.path.join(scratch, "c"), files_per_batch=3)
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, land_orders(orders).collect()))


def test_restart_from_checkpoint_lands_each_record_once(spark, arrivals, scratch):
    source, orders = arrivals
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    q = streams.start_landing(streams.read_order_stream(spark, source, orders.schema, 1), table, ckpt, drain=False)
    _wait_for_batch(q, 1)
    q.stop()
    out = streams.stream_land_orders(spark, source, orders.schema, table, ckpt)
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, land_orders(orders).collect()))


def test_dedup_keeps_first_within_window(spark, arrivals, scratch):
    source, orders = arrivals
    out = streams.stream_dedup_order_records(spark, source, orders.schema, os.path.join(scratch, "t"),
                                             os.path.join(scratch, "c"), window_days=90)
    rows = sorted(orders.collect(), key=lambda r: (r.landed_at, r.feed_file))
    last: dict = {}
    expected = []
    for r in rows:
        prev = last.get(r.row_id)
        if prev is None or r.landed_at - prev > dt.timedelta(days=90):
            expected.append(tuple(r))
            last[r.row_id] = r.landed_at
    assert Counter(map(tuple, out.collect())) == Counter(expected)


def test_daily_profit_with_cutoff(spark, arrivals, scratch):
    source, orders = arrivals
    mart = Mart(spark, scratch)
    out = streams.stream_daily_profit(spark, source, orders.schema, mart, os.path.join(scratch, "c"))
    got = {r.order_date: (r.lines, r.late_lines, r.day_profit) for r in out.collect()}
    from ordermart.operators.model import type_order_lines
    from ordermart.operators.profiling import utc_date
    from ordermart.functions import money

    typed = type_order_lines(land_orders(orders), carry=("landed_at",)).where("order_date IS NOT NULL")
    late = F.datediff(utc_date("landed_at"), "order_date") > 30
    exp = typed.groupBy("order_date").agg(F.count_if(~late), F.count_if(late),
                                          F.sum(F.when(~late, money("profit"))).cast("double")).collect()
    assert got == {r[0]: (r[1], r[2], r[3]) for r in exp}


def test_daily_profit_keeps_its_few_totals_in_few_partitions(spark, arrivals, scratch):
    source, orders = arrivals
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        streams.stream_daily_profit(spark, source, orders.schema, Mart(spark, os.path.join(scratch, "m")), os.path.join(scratch, "c"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "13"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in os.listdir(os.path.join(scratch, "c", "state", "0")) if p.isdigit()]
    assert len(parts) == streams.DAILY_PARTITIONS


def test_dedup_resumes_from_checkpoint(spark, arrivals, scratch):
    source, orders = arrivals
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    kept = streams.dedup_order_stream(streams.read_order_stream(spark, source, orders.schema, 1), 90)
    q = (kept.writeStream.format("parquet").option("checkpointLocation", ckpt).outputMode("append")
         .trigger(processingTime="0 seconds").start(table))
    _wait_for_batch(q, 1)
    q.stop()
    out = streams.stream_dedup_order_records(spark, source, orders.schema, table, ckpt, window_days=90)
    rows = sorted(orders.collect(), key=lambda r: (r.landed_at, r.feed_file))
    last: dict = {}
    expected = []
    for r in rows:
        prev = last.get(r.row_id)
        if prev is None or r.landed_at - prev > dt.timedelta(days=90):
            expected.append(tuple(r))
            last[r.row_id] = r.landed_at
    assert Counter(map(tuple, out.collect())) == Counter(expected)


def test_dedup_restarts_under_other_settings(spark, arrivals, scratch):
    """Another partition count and a session time zone with clock changes alter nothing."""
    source, orders = arrivals
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    kept = streams.dedup_order_stream(streams.read_order_stream(spark, source, orders.schema, 1), 90)
    q = (kept.writeStream.format("parquet").option("checkpointLocation", ckpt).outputMode("append")
         .trigger(processingTime="0 seconds").start(table))
    _wait_for_batch(q, 1)
    q.stop()
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        out = streams.stream_dedup_order_records(spark, source, orders.schema, table, ckpt, window_days=90)
        got = Counter(map(tuple, out.select("row_id", F.unix_micros("landed_at")).collect()))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    last, expected = {}, Counter()
    for r in orders.select("row_id", F.unix_micros("landed_at").alias("at")).orderBy("at", "feed_file").collect():
        if r.row_id not in last or r.at - last[r.row_id] > 90 * 86_400_000_000:
            expected[r.row_id, r.at] += 1
            last[r.row_id] = r.at
    assert got == expected


class _MapInMemory(dict):
    """Map and value state without a stream."""

    value = None
    calls = 0

    def getValue(self, key):
        self.calls += 1
        return super().get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value

    def removeKey(self, key):
        del self[key]

    def iterator(self):
        return iter(self.items())

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_dedup_state_expires():
    """Entries that can't block any more go; the kept rows equal a plain walk over all rows."""
    rng = np.random.default_rng(4)
    at = np.sort(rng.integers(0, 20_000, 3000))
    rows = pd.DataFrame({"row_id": rng.integers(0, 400, 3000), "landed_us": at, "feed_file": "f", "has_id": True})
    keeper = streams.KeepFirstWithin(window=800, slack=10)
    keeper.parts, keeper.progress = _MapInMemory(), _MapInMemory()
    kept, largest = [], 0
    for start in range(0, 3000, 50):
        kept += [tuple(r) for out in keeper.handleInputRows(None, iter([rows[start:start + 50]]), None)
                 for r in out[["row_id", "landed_us"]].to_numpy()]
        oldest = min(v[0] for v in keeper.parts.values())
        assert oldest >= rows.landed_us[start + 49] - 800 - 10 - 800 // 8 - 400
        largest = max(largest, sum(len(v[1]) // 8 for v in keeper.parts.values()))
    last, expected = {}, []
    for i, t in zip(rows.row_id, rows.landed_us):
        if i not in last or t - last[i] > 800:
            expected.append((i, t))
            last[i] = t
    assert sorted(kept) == sorted(expected)
    assert largest < 250


@pytest.mark.parametrize("max_parts", [32, 2])
def test_dedup_state_is_read_and_written_in_few_calls(max_parts):
    """Calls do not grow with the ids of a micro-batch; merged parts forget no id."""
    keeper = streams.KeepFirstWithin(window=1000, slack=10, max_parts=max_parts)
    keeper.parts, keeper.progress = _MapInMemory(), _MapInMemory()
    large = 2**60
    for k in range(6):
        ids = np.concatenate([np.arange(500) + 500 * k, np.arange(500 * k)]) + large
        rows = pd.DataFrame({"row_id": ids, "landed_us": 100 * k, "feed_file": "f", "has_id": True})
        out = pd.concat(keeper.handleInputRows(None, iter([rows]), None))
        assert sorted(out["row_id"] - large) == list(range(500 * k, 500 * k + 500))
    assert keeper.parts.calls <= 6 and len(keeper.parts) <= max_parts
