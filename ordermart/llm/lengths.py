"""Exact token-length histogram of a corpus, and what it answers.

The corpus is encoded once. After that every question about a context limit
is read off the histogram: how many documents fit, how many tokens there
are, how many remain if longer documents are cut at the limit, and which
length a given share of the documents stays within.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.storage import stored
from ordermart.llm.tokens import WordEncoder, text_bytes, vocabulary_path

BLOCK = 1024


def _lengths(path: str):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path)
        for batch in batches:
            counts = [len(encoder.encode(t)) // 4 for t in text_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return measure


def length_histogram(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """(n_tokens, n_docs) for every encoded length that occurs. A null text has length 0."""
    lengths = docs.select(F.col(text).alias("text")).mapInArrow(_lengths(vocabulary_path(tokenizer_dir)), "n_tokens bigint")
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def _above(histogram: DataFrame) -> DataFrame:
    """Add ``docs_above`` and ``tokens_above``: suffix sums over all longer
    lengths. Lengths are summed in blocks first, so that no task sorts the
    whole histogram: only the block totals meet in one window."""
    block = F.floor(F.col("n_tokens") / BLOCK)
    weights = {"docs": F.col("n_docs"), "tokens": F.col("n_docs") * F.col("n_tokens")}
    rows = histogram.withColumn("block", block)
    totals = rows.groupBy("block").agg(*[F.sum(w).alias(f"{k}_in_block") for k, w in weights.items()])
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = totals.select("block", *[F.coalesce(F.sum(f"{k}_in_block").over(longer), F.lit(0)).alias(f"{k}_later") for k in weights])
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.select("*", *[F.coalesce(F.sum(w).over(within), F.lit(0)).alias(f"{k}_inner") for k, w in weights.items()])
    return inner.join(later, "block").select(
        "n_tokens", "n_docs", *[(F.col(f"{k}_inner") + F.col(f"{k}_later")).alias(f"{k}_above") for k in weights])


def context_limit_report(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per encoded length that occurs, taken as a context limit:
    ``context_limit``, ``n_docs`` of exactly that length, ``docs_above`` and
    ``tokens_above`` in longer documents, ``docs_within``, ``tokens_within``,
    ``tokens_truncated`` (all tokens if documents are cut at the limit) and
    ``share_within`` (the limit is this quantile of the lengths).

    Nothing changes between two such lengths but ``tokens_truncated``, which
    grows by ``docs_above`` with each token; ``at_limit`` answers any limit.
    An empty table gives no rows."""
    histogram = stored(length_histogram(docs, text, tokenizer_dir))
    total = histogram.agg(F.sum("n_docs").alias("d"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("t")).first()
    all_docs, all_tokens = F.lit(total["d"]).cast("bigint"), F.lit(total["t"]).cast("bigint")
    rows = _above(histogram)
    within = all_tokens - F.col("tokens_above")
    return rows.select(
        F.col("n_tokens").alias("context_limit"), "n_docs", "docs_above", "tokens_above",
        (all_docs - F.col("docs_above")).alias("docs_within"), within.alias("tokens_within"),
        (within + F.col("docs_above") * F.col("n_tokens")).alias("tokens_truncated"),
        ((all_docs - F.col("docs_above")) / all_docs).alias("share_within"))


def at_limit(report: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: documents and tokens within it, and
    the tokens that remain if documents are cut at it."""
    fits, n = F.col("context_limit") <= limit, F.col("n_docs")
    return report.agg(
        F.sum(F.when(fits, n).otherwise(0)).alias("docs_within"),
        F.sum(F.when(fits, n * F.col("context_limit")).otherwise(0)).alias("tokens_within"),
        F.sum(n * F.least("context_limit", F.lit(limit))).alias("tokens_truncated"))


def length_quantile(report: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of the documents stay within."""
    return report.where(F.col("share_within") >= share).agg(F.min("context_limit")).first()[0]
