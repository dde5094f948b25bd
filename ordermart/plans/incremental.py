"""Incremental loads: take only newly arrived orders files.

A run's data and its record of loaded files become visible together. The
rows of a run are written to their own folder first; the run is committed
by appending one row per loaded file (naming that folder) to the load log.
Readers take only folders named in the log, so a run stopped before its
commit leaves nothing visible and a rerun loads the same files again,
once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.operators.landing import land_orders
from ordermart.operators.model import SUMMARY_COLUMNS, profit_summary, type_order_lines, fact_orders
from ordermart.plans.mart import Commit, Mart
from ordermart.sources.json_orders import land_order_json

LOAD_LOG_SCHEMA = "feed_file string, rows bigint, run string, committed_at timestamp"


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a log folder, none if nothing was ever logged. Any other
    failure is raised: taking it for an empty log would load files twice."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class FileLoadLog:
    """Durable record of which orders files a table has taken in."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @property
    def path(self) -> str:
        return f"{self.location}/_loaded_files"

    def entries(self) -> DataFrame:
        return read_log(self.spark, f"{self.path}/*", LOAD_LOG_SCHEMA)

    def commit(self, loaded: DataFrame, run: str) -> None:
        """Record a run's files in the run's own log folder, so concurrent
        runs never share an output folder."""
        (loaded.select("feed_file", "rows", F.lit(run).alias("run"), F.current_timestamp().alias("committed_at"))
         .coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/{run}"))

    def new_files(self, orders: DataFrame) -> DataFrame:
        """Rows of ``orders`` whose feed_file is not yet in the log."""
        seen = self.entries().select("feed_file")
        return orders.join(seen, "feed_file", "left_anti").select(*orders.columns)


def _run_id() -> str:
    return f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def append_new_order_files(spark: SparkSession, orders: DataFrame, location: str) -> DataFrame:
    """Append the landed rows of every feed_file not loaded before to the
    landing table at ``location`` and record the files. Returns one row
    per file loaded by this run: feed_file and rows."""
    log = FileLoadLog(spark, location)
    run = _run_id()
    fresh = land_orders(log.new_files(orders))
    folder = f"{location}/bronze_orders_landing/{run}"
    fresh.write.mode("errorifexists").parquet(folder)
    loaded = spark.read.parquet(folder).groupBy("feed_file").agg(F.count("*").alias("rows"))
    log.commit(loaded, run)
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(f"{log.path}/{run}").select("feed_file", "rows")


def appended_landing(spark: SparkSession, location: str) -> DataFrame | None:
    """The landing table: rows of every committed run (None before the first)."""
    runs = [r["run"] for r in FileLoadLog(spark, location).entries().select("run").distinct().collect()]
    if not runs:
        return None
    return spark.read.parquet(*[f"{location}/bronze_orders_landing/{r}" for r in runs])


def merge_summaries(stored: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Add a summary of new lines to the stored summary. Totals are exact
    two-place amounts, so re-adding them as decimals keeps the sum exact;
    a group whose profits are all NULL stays NULL."""
    both = delta if stored is None else stored.select(*SUMMARY_COLUMNS).unionByName(delta.select(*SUMMARY_COLUMNS))
    keys = SUMMARY_COLUMNS[:-1]
    return both.groupBy(*keys).agg(F.sum(money("total_profit")).cast("double").alias("total_profit"))


def update_profit_summary(spark: SparkSession, orders: DataFrame, dim_customers: DataFrame,
                          dim_contacts: DataFrame, dim_products: DataFrame, mart) -> DataFrame:
    """Fold the lines of newly arrived files into table fact_profit_summary.

    The files of a run are logged under the summary version they produce
    before that version is committed; processed files are those logged
    under a committed version, so a stop between the two steps is retried
    in full and no file is ever counted twice."""
    commits = mart.commit_history("fact_profit_summary")
    versions = commits.select(F.col("path").alias("version"))
    log_path = f"{mart.location}/_summary_files"
    logged = read_log(spark, f"{log_path}/*", "feed_file string, version string")
    done = logged.join(versions, "version", "left_semi").select("feed_file")
    new = orders.join(done, "feed_file", "left_anti")
    files = new.select("feed_file").distinct()
    typed = type_order_lines(land_orders(new))
    delta = profit_summary(fact_orders(typed, dim_customers, dim_contacts, dim_products))
    latest = mart.latest_commits().get("fact_profit_summary")
    stored = mart.read_path(latest.path) if latest else None
    merged = merge_summaries(stored, delta)
    version = mart.next_version_path("fact_profit_summary")
    files.select("feed_file", F.lit(version).alias("version")).write.mode("errorifexists").parquet(
        f"{log_path}/{version.rstrip('/').rsplit('/', 1)[-1]}")
    mart.write("fact_profit_summary", merged, path=version)
    return mart.table("fact_profit_summary")


def _parts_after(upstream: Commit, derived: Commit) -> list[str]:
    """Folders of ``upstream`` that came after ``derived`` was last built
    from it. Fingerprints name the folder that was the newest by then."""
    sources = {source.partition("@")[2] for source in derived.fingerprint.split("|")}
    used = [i for i, part in enumerate(upstream.parts) if part in sources]
    if not used:
        raise ValueError(f"{derived.table} was not built from the stored {upstream.table}; run a full refresh")
    return upstream.parts[used[-1] + 1:]


def add_json_delivery(records: DataFrame, mart: Mart) -> DataFrame:
    """Load raw JSON order records (feed_file, record_no, body) into a
    refreshed mart; returns the profit summary afterwards.

    Files loaded before are left out. Readable records are added to
    bronze_orders_landing, others to bronze_order_json_quarantine. Then the
    fact takes in the landed lines it lacks, and the summary the fact lines
    it lacks; nothing older is read or written again but the summary itself.
    Each step sees from the commits what is still to do, so a load that
    stopped anywhere is finished by the next one. Run one load at a time."""
    spark = mart.spark
    landing = mart.current("bronze_orders_landing")
    log_path = f"{mart.location}/_delivered_files"
    logged = read_log(spark, f"{log_path}/*", "feed_file string, version string")
    new = records.join(logged.where(F.col("version").isin(landing.parts)), "feed_file", "left_anti")
    if not new.isEmpty():
        landed, unreadable = land_order_json(new)
        held = mart.latest_commits().get("bronze_order_json_quarantine")
        if held:
            unreadable = unreadable.join(mart.read(held), ["feed_file", "record_no"], "left_anti")
        mart.write("bronze_order_json_quarantine", unreadable, add_to=held)
        version = mart.next_version_path("bronze_orders_landing")
        new.select("feed_file").distinct().select("feed_file", F.lit(version).alias("version")).write.mode("errorifexists").parquet(
            f"{log_path}/{version.rsplit('/', 1)[-1]}")
        landed = landed.withColumn("landed_at", F.current_timestamp())
        columns = [F.col(f.name).cast(f.dataType) for f in mart.read(landing).schema]
        landing = mart.write("bronze_orders_landing", landed.select(*columns), "delivery", path=version, add_to=landing)

    fact = mart.current("fact_orders")
    lines = _parts_after(landing, fact)
    if lines:
        dimensions = [mart.table(t) for t in ("dim_customers", "dim_customers_contact", "dim_products_details")]
        added = fact_orders(type_order_lines(spark.read.format(mart.format).load(lines)), *dimensions)
        fact = mart.write("fact_orders", added, f"fact_orders|bronze_orders_landing@{landing.path}", add_to=fact)

    summary = mart.current("fact_profit_summary")
    lines = _parts_after(fact, summary)
    if lines:
        delta = profit_summary(spark.read.format(mart.format).load(lines))
        mart.write("fact_profit_summary", merge_summaries(mart.read(summary), delta), f"fact_profit_summary|fact_orders@{fact.path}")
    return mart.table("fact_profit_summary")


def unseen_files(spark: SparkSession, folder: str, location: str, pattern: str = "*") -> list[str]:
    """Paths of files in ``folder`` (matching ``pattern``) whose names are not
    yet in the load log at ``location``. Only the folder listing and the
    log are read, never the rows of files already loaded."""
    jvm = spark._jvm
    glob = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    fs = glob.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = fs.globStatus(glob) or []
    names = {s.getPath().getName(): s.getPath().toString() for s in statuses if s.isFile()}
    seen = {r["feed_file"] for r in FileLoadLog(spark, location).entries().select("feed_file").distinct().collect()}
    return [names[n] for n in sorted(names) if n not in seen]


def append_new_json_files(spark: SparkSession, folder: str, location: str, schema=None) -> DataFrame | None:
    """Land every orders JSON file in ``folder`` not loaded before, reading
    only those files; each record's feed_file is its file name. Returns the
    per-file row counts of this run, or None when nothing is new."""
    from ordermart.sources.files import read_order_json

    paths = unseen_files(spark, folder, location, "*.json")
    if not paths:
        return None
    raw = read_order_json(spark, paths, schema).withColumn("feed_file", F.col("_metadata.file_name"))
    return append_new_order_files(spark, raw, location)
