"""Raw documents to packed training sequences, in five stages.

Each stage works on all rows that the one before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.storage import remove_stored, store
from ordermart.llm.boilerplate import drop_site_boilerplate
from ordermart.llm.decontamination import remove_benchmark_passages
from ordermart.llm.language import keep_identified
from ordermart.llm.near_duplicates import keep_one_of_each_group
from ordermart.llm.packing import pack_documents


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as its text now has it."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that a source repeats on many of its documents."""
    return _measured(drop_site_boilerplate(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages of the benchmark items."""
    return _measured(remove_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces and their places in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; each result is stored before the next stage reads it."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), None
    for _, stage in STAGES[:-1]:
        docs, newer = store(stage(spark, docs, folder))
        if path:
            remove_stored(spark, path)
        path = newer
    return STAGES[-1][1](spark, docs, folder)
