"""Stored mart tables: versioned folders plus a durable commit log.

Each table write goes to a new version folder under the mart location and
becomes visible only when a record naming it is added to the commit log
(``_commits``): one small JSON file per commit, written under a hidden
temporary name and renamed into place. A stopped job therefore never exposes a partly written table:
readers follow the log, and an uncommitted version folder is simply never
referenced. Tables of a mart with a chosen location are also registered as views in
the session catalog under the mart's schema, so SQL users can query them by name.

The default location is the shared folder the session names in
``spark.checkpoint.dir`` (falling back to the warehouse folder), the place
a cluster gives every executor for durable intermediate data.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.storage import stored
from ordermart.operators import landing, model
from ordermart.operators.quality import compare_tables
from ordermart.sources.tables import Feed, file_digest, require_feeds

# The eight mart tables in build order, each with the tables or feeds it reads.
MART_TABLES = [
    ("bronze_orders_landing", ["feed:orders"]),
    ("bronze_customers_landing", ["feed:customers"]),
    ("bronze_products_landing", ["feed:products"]),
    ("dim_customers", ["bronze_customers_landing"]),
    ("dim_customers_contact", ["bronze_customers_landing"]),
    ("dim_products_details", ["bronze_products_landing"]),
    ("fact_orders", ["bronze_orders_landing", "dim_customers", "dim_customers_contact", "dim_products_details"]),
    ("fact_profit_summary", ["fact_orders"]),
]
LANDING_TABLES = [t for t, _ in MART_TABLES[:3]]


def shared_folder(spark: SparkSession) -> str:
    """The session's shared durable folder: ``spark.checkpoint.dir`` when
    set, else the SQL warehouse folder."""
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


@dataclass
class Commit:
    """A table version: the rows in ``path`` and in the ``earlier`` folders it adds to."""

    table: str
    path: str
    fingerprint: str
    n: int
    earlier: tuple[str, ...] = ()

    @property
    def parts(self) -> list[str]:
        return [*self.earlier, self.path]


class Mart:
    """A catalog schema and a storage location holding the mart tables. Only
    a ``listed`` mart points the schema's views at the tables it writes."""

    def __init__(self, spark: SparkSession, location: str, schema: str = "sales_channel", format: str = "parquet",
                 listed: bool = True):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.format = format
        self.listed = listed

    @classmethod
    def in_session(cls, spark: SparkSession, schema: str = "sales_channel", fresh: bool = False) -> "Mart":
        """A mart under the session's shared folder; ``fresh`` gives a new,
        empty location for an isolated run, which leaves the catalog alone."""
        loc = f"{shared_folder(spark)}/ordermart/{schema}"
        if fresh:
            loc = f"{loc}/run-{uuid.uuid4().hex[:12]}"
        return cls(spark, loc, schema, listed=not fresh)

    @property
    def commit_log(self) -> str:
        return f"{self.location}/_commits"

    def create_schema(self) -> None:
        """Create the catalog schema if absent; a second call changes nothing."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema}`")

    def use_schema(self) -> None:
        self.create_schema()
        self.spark.catalog.setCurrentDatabase(self.schema)

    def _fs(self, path: str):
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), hpath

    def _records(self) -> list[dict]:
        """Every commit record, oldest first. Records are small metadata
        files read on the driver, one per committed table version."""
        fs, _ = self._fs(self.commit_log)
        jvm = self.spark._jvm
        statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.commit_log}/*.json"))
        records = []
        for status in sorted(statuses or [], key=lambda st: st.getPath().getName()):
            stream = fs.open(status.getPath())
            try:
                record = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                records += record.get("tables", [record])
            finally:
                stream.close()
        return records

    def _append_record(self, record: dict) -> None:
        """Write one commit record: to a hidden temporary name first, then
        renamed into place, so a reader sees the whole record or none."""
        name = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex}"
        fs, tmp = self._fs(f"{self.commit_log}/_{name}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
        _, final = self._fs(f"{self.commit_log}/{name}.json")
        if not fs.rename(tmp, final):
            raise OSError(f"could not write commit record {final}")

    def _log(self) -> DataFrame:
        rows = [(r["table"], r["path"], r["fingerprint"], r["n"]) for r in self._records()]
        return self.spark.createDataFrame(rows, "table string, path string, fingerprint string, n bigint")

    def latest_commits(self) -> dict[str, Commit]:
        """Latest committed version of each table."""
        latest: dict[str, Commit] = {}
        for r in self._records():
            latest[r["table"]] = Commit(r["table"], r["path"], r["fingerprint"], r["n"], tuple(r.get("earlier", ())))
        return latest

    def next_version_path(self, name: str) -> str:
        """A new, unused version folder for table ``name``."""
        version = f"v-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        return f"{self.location}/{name}/{version}"

    def commit_history(self, name: str) -> DataFrame:
        """Every committed version of table ``name`` (table, path, fingerprint, n)."""
        return self._log().where(F.col("table") == name)

    def write(self, name: str, df: DataFrame, fingerprint: str = "", partition_by: list[str] | None = None,
              path: str | None = None, add_to: Commit | None = None) -> Commit:
        """Store ``df`` as a new version of table ``name`` and commit it,
        replacing the earlier version for every reader. With ``add_to`` the
        new version also keeps that version's rows, where they are."""
        path = path or self.next_version_path(name)
        writer = df.write.format(self.format).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        n = self.read_path(path).count() + (add_to.n if add_to else 0)
        commit = Commit(name, path, fingerprint, n, tuple(add_to.parts) if add_to else ())
        self._append_record({**asdict(commit), "committed_at": time.time()})
        if self.listed:
            self.register(commit)
        return commit

    def commit_together(self, commits: list[Commit]) -> None:
        """Make versions of several tables current in one record, so that
        whoever reads the log gets all of them or none. Catalog views stay as
        they are: they could only be replaced one after the other."""
        self._append_record({"tables": [asdict(c) for c in commits], "committed_at": time.time()})

    def register(self, commit: Commit) -> None:
        """Point the catalog view ``schema.table`` at a committed version.
        Replacing the view leaves no moment without it."""
        self.create_schema()
        parts = " UNION ALL ".join(f"SELECT * FROM {self.format}.`{p}`" for p in commit.parts)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.schema}`.`{commit.table}` AS {parts}")

    def inspect(self, name: str, count_only: bool = False) -> DataFrame:
        """A stored table through SQL on the catalog: all rows, or one row
        with its count (``n``)."""
        qualified = f"`{self.schema}`.`{name}`"
        if count_only:
            return self.spark.sql(f"SELECT count(*) AS n FROM {qualified}")
        return self.spark.sql(f"SELECT * FROM {qualified}")

    def read_path(self, path: str) -> DataFrame:
        return self.spark.read.format(self.format).load(path)

    def current(self, name: str) -> Commit:
        """The latest committed version of a table; fails naming a table that has none."""
        commit = self.latest_commits().get(name)
        if commit is None:
            raise KeyError(f"table {name} has no committed version in {self.location}")
        return commit

    def read(self, commit: Commit) -> DataFrame:
        """All rows of a committed version."""
        return self.spark.read.format(self.format).load(commit.parts)

    def table(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.read(self.current(name))


def build_table(name: str, inputs: dict[str, DataFrame]) -> DataFrame:
    """The job that builds one mart table from its stored inputs."""
    if name == "bronze_orders_landing":
        return landing.land_orders(inputs["feed:orders"])
    if name == "bronze_customers_landing":
        return landing.land_customers(inputs["feed:customers"])
    if name == "bronze_products_landing":
        return landing.land_products(inputs["feed:products"])
    if name == "dim_customers":
        return model.dim_customers(inputs["bronze_customers_landing"])
    if name == "dim_customers_contact":
        return model.dim_customer_contacts(inputs["bronze_customers_landing"])
    if name == "dim_products_details":
        return model.dim_products(inputs["bronze_products_landing"])
    if name == "fact_orders":
        typed = model.type_order_lines(inputs["bronze_orders_landing"])
        return model.fact_orders(typed, inputs["dim_customers"], inputs["dim_customers_contact"],
                                 inputs["dim_products_details"])
    if name == "fact_profit_summary":
        return model.profit_summary(inputs["fact_orders"])
    raise KeyError(name)


def build_levels(tables: list[tuple[str, list[str]]]) -> list[list[str]]:
    """Group tables into levels whose members depend only on earlier levels."""
    level: dict[str, int] = {}
    for table, deps in tables:
        level[table] = 1 + max([level.get(d, -1) for d in deps], default=-1)
    out: list[list[str]] = [[] for _ in range(max(level.values()) + 1)]
    for table, _ in tables:
        out[level[table]].append(table)
    return out


def refresh_mart(
    spark: SparkSession,
    feeds: dict[str, Feed],
    mart: Mart,
    resume: bool = False,
    on_written: Callable[[Commit], None] | None = None,
    parallel: bool = True,
) -> DataFrame:
    """Rebuild the eight mart tables in dependency order.

    All feeds are checked before anything is written; a missing one fails
    naming it. Each layer is stored and read back by the next, which keeps
    every job's lineage short. Tables of one dependency level (the three
    landings, the three dimensions) are built as concurrent Spark jobs when
    ``parallel``. With ``resume`` a table whose committed version was built
    from the same inputs (same feed files, same upstream versions) is kept;
    anything downstream of a rebuilt table is rebuilt. Returns one row per
    table: table, n and rebuilt.
    """
    require_feeds(spark, feeds)
    if mart.listed:
        mart.create_schema()
    raw = {f"feed:{name}": feed.read(spark) for name, feed in feeds.items()}
    deps_of = dict(MART_TABLES)
    committed = mart.latest_commits() if resume else {}
    fingerprints: dict[str, str] = {}
    paths: dict[str, str] = {}
    results: dict[str, tuple[int, bool]] = {}

    def digest(name: str) -> None:
        fingerprints[f"feed:{name}"] = f"feed:{name}={file_digest(spark, feeds[name].path)}"

    def build(table: str) -> None:
        deps = deps_of[table]
        fingerprint = "|".join([table] + [fingerprints[d] for d in deps])
        prior = committed.get(table)
        if prior is not None and prior.fingerprint == fingerprint:
            commit, rebuilt = prior, False
            if mart.listed:
                mart.register(prior)
        else:
            inputs = {d: raw[d] if d.startswith("feed:") else mart.read_path(paths[d]) for d in deps}
            commit, rebuilt = mart.write(table, build_table(table, inputs), fingerprint), True
            if on_written is not None:
                on_written(commit)
        fingerprints[table] = f"{table}@{commit.path}"
        paths[table] = commit.path
        results[table] = (commit.n, rebuilt)

    if parallel:
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(digest, sorted(feeds)))
            for level in build_levels(MART_TABLES):
                # list() re-raises the first failure of the level
                list(pool.map(build, level))
    else:
        for name in sorted(feeds):
            digest(name)
        for table, _ in MART_TABLES:
            build(table)
    rows = [(table, *results[table]) for table, _ in MART_TABLES]
    return spark.createDataFrame(rows, "table string, n bigint, rebuilt boolean")


def describe_tables(mart: Mart) -> DataFrame:
    """One row per column of the eight tables: table, column, type, rows and
    filled, the rows where it is neither NULL nor an empty text. The tables
    are read by their plain names in the mart's schema; the session's own
    current schema is the same afterwards."""
    spark, found = mart.spark, []
    before = spark.catalog.currentDatabase()
    for name, _ in MART_TABLES:
        mart.register(mart.current(name))
    mart.use_schema()
    try:
        for name, _ in MART_TABLES:
            table = spark.table(name)
            counts = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"), F.count_if(
                F.col(f.name).isNotNull() & (F.col(f.name).cast("string") != "")).alias("filled")) for f in table.schema]
            row = table.agg(F.count("*").alias("rows"), F.array(*counts).alias("columns"))
            found.append(row.select(F.lit(name).alias("table"), F.explode("columns").alias("c"), "rows").select(
                "table", "c.column", "c.type", "rows", "c.filled"))
    finally:
        spark.catalog.setCurrentDatabase(before)
    return reduce(DataFrame.unionByName, found)


def audit_mart(feeds: dict[str, Feed], mart: Mart) -> DataFrame:
    """Compare each stored table with what a refresh from ``feeds`` would
    store now; one row per table (see ``quality.compare_tables``). The mart
    is only read; dimensions and fact are built once, in the checkpoint folder."""
    require_feeds(mart.spark, feeds)
    tables = {f"feed:{name}": feed.read(mart.spark) for name, feed in feeds.items()}
    found = []
    for name, inputs in MART_TABLES:
        fresh = build_table(name, {i: tables[i] for i in inputs})
        tables[name] = fresh if name in LANDING_TABLES else stored(fresh)
        found.append(compare_tables(name, mart.table(name), tables[name]))
    return reduce(DataFrame.unionByName, found)
