"""Structured Streaming jobs over arriving orders files.

The source is a folder that order files land in; Spark's file source picks
new files up in arrival order and records progress in the checkpoint. The
landing sink is Spark's file sink, which commits each micro-batch's files
in its own log, so a stop at any point (even mid-batch) followed by a
restart from the same checkpoint lands every record exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from ordermart.functions import money
from ordermart.operators.landing import land_orders
from ordermart.operators.model import type_order_lines
from ordermart.operators.profiling import utc_date

# Partitions of the daily totals: a row per order date needs no more, however many lines there are.
DAILY_PARTITIONS = 8

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_order_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Orders files arriving in ``source`` as a stream, oldest file first;
    a micro-batch takes all waiting files unless ``files_per_batch`` is set."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_landing(stream: DataFrame, table_path: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Append each batch of landed records to the landing table folder."""
    writer = (land_orders(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="0 seconds")
    return writer.start(table_path)


def stream_land_orders(spark: SparkSession, source: str, schema: StructType, table_path: str,
                       checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Land all files available in ``source`` (resuming from ``checkpoint``)
    and return the landing table. Readers of ``table_path`` see only
    committed batches."""
    q = start_landing(read_order_stream(spark, source, schema, files_per_batch), table_path, checkpoint)
    q.awaitTermination()
    return spark.read.parquet(table_path)


def daily_profit_with_cutoff(stream: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Streaming aggregate per order date: non-late lines and their exact
    profit total, and late lines (landed more than ``late_after_days`` after
    the order date, by UTC calendar date). State is one row per order date,
    so it is bounded by the calendar, not by the data volume."""
    typed = type_order_lines(land_orders(stream), carry=("landed_at",))
    dated = typed.where(F.col("order_date").isNotNull())
    late = F.datediff(utc_date("landed_at"), F.col("order_date")) > late_after_days
    return dated.groupBy("order_date").agg(
        F.count_if(~late).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(~late, money("profit"))).alias("day_profit"),
    )


class KeepFirstWithin(StatefulProcessor):
    """Keeps a row iff no kept row of the same id landed at most ``window``
    microseconds before.

    State is a map of parts: the ids kept in one micro-batch and when, as two
    packed arrays. So state is read and written in a few calls, not once per
    id, and a micro-batch writes only what it has kept. Rows arrive in
    landing order up to ``slack``, so an id kept before (latest time seen
    - slack - window) can never block again, and a part with only such ids is
    removed. More than ``max_parts`` parts are merged into one. Rows without
    an id are never taken for copies of one another."""

    def __init__(self, window: int, slack: int, max_parts: int = 32):
        self.window = window
        self.slack = slack
        self.max_parts = max_parts

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.parts = handle.getMapState("parts", "part bigint", "latest bigint, ids binary, times binary")
        self.progress = handle.getValueState("progress", "latest bigint, next_part bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["landed_us", "feed_file"], kind="stable", ignore_index=True)
        known = np.flatnonzero(batch["has_id"].to_numpy())
        ids, times = batch["row_id"].to_numpy(np.int64)[known], batch["landed_us"].to_numpy(np.int64)[known]
        latest, next_part = self.progress.get() or (0, 0)
        latest = max(latest, int(batch["landed_us"].iloc[-1]))
        parts = {part[0]: value for part, value in self.parts.iterator()}
        keep = ~batch["has_id"].to_numpy()
        kept = first_within(ids, times, *_unpacked(parts.values()), self.window)
        keep[known[kept]] = True
        self._remember(parts, ids[kept], times[kept], next_part, latest - self.slack - self.window)
        self.progress.update((latest, next_part + 1))
        yield batch[keep]

    def _remember(self, parts: dict, ids: np.ndarray, times: np.ndarray, part: int, oldest: int) -> None:
        """Store newly kept ids as ``part`` and drop parts that only hold ids kept before ``oldest``."""
        gone = [k for k, v in parts.items() if v[0] < oldest]
        if len(parts) - len(gone) >= self.max_parts:
            old_ids, old_times = _unpacked(parts.values())
            ids, times, gone = np.concatenate([old_ids, ids]), np.concatenate([old_times, times]), list(parts)
        for k in gone:
            self.parts.removeKey((k,))
        live = times >= oldest
        if live.any():
            self.parts.updateValue((part,), (int(times[live].max()), ids[live].tobytes(), times[live].tobytes()))

    def close(self) -> None:
        pass


def _unpacked(parts: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and times of all parts, one after the other."""
    parts = list(parts)
    return tuple(np.frombuffer(b"".join(bytes(v[i]) for v in parts), np.int64) for i in (1, 2))


def first_within(ids: np.ndarray, times: np.ndarray, kept_ids: np.ndarray, kept_times: np.ndarray, window: int) -> np.ndarray:
    """Whether each row is kept: no kept row of its id, from before or among
    these rows, has a time at most ``window`` before its own. Rows come in
    the order in which they are judged: first the first row of every id, then
    every second one, and so on, so there are as many steps as the most
    frequent id has rows."""
    keep = np.zeros(len(ids), bool)
    found, row_id = np.unique(ids, return_inverse=True)
    order = np.argsort(row_id, kind="stable")
    sizes = np.bincount(row_id, minlength=len(found))
    ends = np.cumsum(sizes)
    at = ends - sizes
    never = np.iinfo(np.int64).min
    last = np.full(len(found), never)
    place = np.minimum(np.searchsorted(found, kept_ids), max(len(found) - 1, 0))
    same = found[place] == kept_ids if len(found) else np.zeros(len(kept_ids), bool)
    np.maximum.at(last, place[same], kept_times[same])
    sorted_times = times[order]
    open_ids = np.arange(len(found))
    while len(open_ids):
        here = at[open_ids]
        now = sorted_times[here]
        free = (last[open_ids] == never) | (last[open_ids] < now - window)
        keep[order[here[free]]] = True
        last[open_ids[free]] = now[free]
        at[open_ids] += 1
        open_ids = open_ids[at[open_ids] < ends[open_ids]]
    return keep


def dedup_order_stream(stream: DataFrame, window_days: int = 90, slack_days: int = 1, buckets: int = 256) -> DataFrame:
    """Drop repeated and re-sent records: a record is kept iff no kept record
    with the same row_id landed at most ``window_days`` before it. Ids are
    remembered only while they can still block a later record, so state is
    bounded by the records of one window, with 16 bytes for each. Python is
    called once per hash bucket of row_id; ``buckets`` must stay the same for the life of a checkpoint.
    Landing times pass as microseconds, so no time zone touches them.

    Map state needs the RocksDB state store, which this sets for the session;
    running streams and existing checkpoints keep theirs."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    day = 86_400_000_000
    bucket = F.pmod(F.xxhash64("row_id", F.when(F.col("row_id").isNull(), F.col("landed_at"))), F.lit(buckets))
    # A missing id passes as 0 with a flag: pandas would turn a column with nulls, and so large ids, into floats.
    keyed = stream.withColumns({"id_bucket": bucket, "landed_us": F.unix_micros("landed_at"), "has_id": F.col("row_id").isNotNull(),
                                "row_id": F.coalesce("row_id", F.lit(0).cast("bigint"))}).drop("landed_at")
    out = keyed.groupBy("id_bucket").transformWithStateInPandas(
        KeepFirstWithin(window_days * day, slack_days * day), outputStructType=keyed.schema, outputMode="Append", timeMode="None")
    return out.withColumns({"landed_at": F.timestamp_micros("landed_us"), "row_id": F.when(F.col("has_id"), F.col("row_id"))}).select(*stream.columns)


def run_to_completion(query_df: DataFrame, checkpoint: str, on_batch, state_partitions: int) -> None:
    """Drain a streaming DataFrame through ``on_batch(batch_df, batch_id)``
    with everything currently available, then stop. A new checkpoint keeps
    its state in ``state_partitions``; each costs every micro-batch a task
    and a file. The session's own setting is the same afterwards."""
    conf, name = query_df.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, state_partitions)
    try:
        q = (query_df.writeStream.option("checkpointLocation", checkpoint).outputMode("complete")
             .foreachBatch(on_batch).trigger(availableNow=True).start())
    finally:
        conf.set(name, before)
    q.awaitTermination()


def stream_daily_profit(spark: SparkSession, source: str, schema: StructType, mart, checkpoint: str,
                        late_after_days: int = 30, files_per_batch: int | None = None) -> DataFrame:
    """Maintain table daily_profit_with_cutoff from the orders stream. Each
    micro-batch's complete aggregate replaces the stored version, keyed by
    batch, so a replayed batch writes the same table again."""
    agg = daily_profit_with_cutoff(read_order_stream(spark, source, schema, files_per_batch), late_after_days)

    def store(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("order_date", "lines", "late_lines", F.col("day_profit").cast("double").alias("day_profit"))
        mart.write("daily_profit_with_cutoff", out, fingerprint=f"batch={batch_id}")

    run_to_completion(agg, checkpoint, store, DAILY_PARTITIONS)
    return mart.table("daily_profit_with_cutoff")


def stream_dedup_order_records(spark: SparkSession, source: str, schema: StructType, table_path: str,
                               checkpoint: str, window_days: int = 90, files_per_batch: int | None = None) -> DataFrame:
    """Write the de-duplicated orders stream to ``table_path`` and return it."""
    kept = dedup_order_stream(read_order_stream(spark, source, schema, files_per_batch), window_days)
    q = (kept.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(table_path))
    q.awaitTermination()
    return spark.read.parquet(table_path)
