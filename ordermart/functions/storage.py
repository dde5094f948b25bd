"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


_written: set[str] = set()


def store(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet under the session's checkpoint folder.
    Returns it as read back from there, and its folder. Cuts the lineage
    like ``checkpoint()``, computes the rows once, and gives the planner the
    table's real size. Needs ``spark.checkpoint.dir``; a lost executor loses
    none of the rows."""
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = f"{folder}/stored-{uuid4().hex}"
    df.write.parquet(path)
    _written.add(path)
    return spark.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame) -> DataFrame:
    """``df`` as ``store`` wrote it, for tables that stay."""
    return store(df)[0]


def remove_stored(spark: SparkSession, path: str) -> None:
    """Remove a table that ``store`` wrote in this process and that no later
    step reads any more."""
    if path not in _written:
        raise ValueError(f"{path} was not written by this process")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _written.discard(path)
