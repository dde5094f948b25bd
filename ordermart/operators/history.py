"""Customer dimension over successive workbook exports.

Each workbook export is a full snapshot of the customers it lists. The
export date is the date in the workbook's file name. ``upsert_exports``
merges exports into a stored dimension one at a time; ``scd2_history``
keeps a dated version per change. Within an export, duplicate rows of a
key reduce to the same survivor as in the customer dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import clean_email, clean_phone, money, strip_spaces
from ordermart.operators import with_mart_tables
from ordermart.operators.model import CUSTOMER_SURVIVOR_ORDER, dedup_by_key, filter_key_present

# ISO date embedded in an export's workbook name, e.g. customer_export_2017-06-30_r00.xlsx.
EXPORT_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"
UPSERT_COLUMNS = ["customer_id", "customer_name", "country", "segment", "region", "email", "phone",
                  "source_workbook"]
HISTORY_TRACKED = ["customer_name", "email", "phone", "city", "segment"]


def export_date(workbook: str | F.Column) -> F.Column:
    """The export date embedded in a workbook file name."""
    c = F.col(workbook) if isinstance(workbook, str) else workbook
    return F.to_date(F.regexp_extract(c, EXPORT_DATE_PATTERN, 1), "yyyy-MM-dd")


def export_survivors(landed_customers: DataFrame) -> DataFrame:
    """One surviving row per (workbook, customer_id), email and phone cleaned."""
    valid = filter_key_present(
        landed_customers.select("workbook", "customer_id", *CUSTOMER_SURVIVOR_ORDER), "customer_id")
    rows = dedup_by_key(valid, ["workbook", "customer_id"], CUSTOMER_SURVIVOR_ORDER)
    return rows.select(
        "workbook", "customer_id", "customer_name", "country", "segment", "region",
        clean_email("email").alias("email"), clean_phone("phone").alias("phone"),
        "city", export_date("workbook").alias("export_date"),
    )


def export_order(landed_customers: DataFrame) -> list[str]:
    """Workbook names in export-date order (one small row per export file)."""
    books = landed_customers.select("workbook").distinct().withColumn("d", export_date("workbook"))
    return [r["workbook"] for r in books.orderBy("d", "workbook").collect()]


def merge_export(dimension: DataFrame | None, export: DataFrame) -> DataFrame:
    """Apply one export: its keys are inserted or fully replaced, other keys
    stay. A key keeps the row of its latest export, so applying an export a
    second time, or after a later one, changes nothing."""
    rows = export.select(*UPSERT_COLUMNS[:-1], F.col("workbook").alias("source_workbook"))
    both = rows if dimension is None else dimension.select(*UPSERT_COLUMNS).unionByName(rows)
    ranked = both.withColumn("_d", export_date("source_workbook"))
    best = F.max(F.struct("_d", "source_workbook", *[c for c in UPSERT_COLUMNS if c not in
                                                      ("customer_id", "source_workbook")])).alias("b")
    merged = ranked.groupBy("customer_id").agg(best)
    return merged.select("customer_id", *[F.col(f"b.{c}").alias(c) for c in UPSERT_COLUMNS[1:]])


def scd2_history(landed_customers: DataFrame) -> DataFrame:
    """One version per customer and change of name, email, phone, city or
    segment across exports in date order (NULLs equal). The windows run
    over one row per (customer, export), a handful per customer."""
    rows = export_survivors(landed_customers)
    w = Window.partitionBy("customer_id").orderBy("export_date", "workbook")
    prev = F.struct(*[F.lag(c).over(w) for c in HISTORY_TRACKED])
    cur = F.struct(*[F.col(c) for c in HISTORY_TRACKED])
    first = F.row_number().over(w) == 1
    flagged = rows.withColumn("_new", first | ~prev.eqNullSafe(cur))
    versions = flagged.where("_new")
    v = Window.partitionBy("customer_id").orderBy("export_date")
    return versions.select(
        "customer_id",
        F.col("export_date").alias("valid_from"),
        F.lead("export_date").over(v).alias("valid_to"),
        *HISTORY_TRACKED,
    ).select("customer_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
             *HISTORY_TRACKED)


def profit_by_segment_at_order_time(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Lines and profit per order year and the segment the customer had when ordering.

    ``history`` holds the versions of ``scd2_history``. A line takes the
    version valid on its order date, or the first one if it is older than
    that. ``moved_lines`` counts lines whose customer is in another segment
    today. Lines are summed per customer and day before they meet the
    versions, so a customer with a large share of them is no hot key."""
    days = fact.where(F.col("order_date").isNotNull()).groupBy("customer_id", "order_date").agg(
        F.count("*").alias("lines"), F.sum(money("profit")).alias("profit"))
    # A customer has at most one version for each export. Of versions that
    # start on one day, all but the last end on it and sort before it.
    end = F.coalesce("valid_to", F.lit("9999-12-31").cast("date"))
    versions = history.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", end.alias("end"), "segment"))).alias("versions"))
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.col("order_date"))
    then = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.element_at("versions", 1))["segment"]
    now = F.element_at("versions", -1)["segment"]
    placed = days.join(versions, "customer_id").select(
        F.year("order_date").alias("year"), then.alias("segment"), "lines", "profit", F.when(~then.eqNullSafe(now), F.col("lines")).alias("moved"))
    return placed.groupBy("year", "segment").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("moved"), F.lit(0)).alias("moved_lines"),
        F.round(F.sum("profit"), 2).cast("double").alias("total_profit"))


# Independent DuckDB statements over the raw customer_sheet table.
_EXPORT_SURVIVORS_CTE = """
, export_rows AS (
    SELECT workbook, customer_id, customer_name, country, segment, region,
           replace(trim(email, ' '), '#ERROR!', '') AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
           city, CAST(regexp_extract(workbook, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS export_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY workbook, customer_id ORDER BY
            customer_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST,
            address ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST,
            state ASC NULLS LAST, segment ASC NULLS LAST, region ASC NULLS LAST,
            postal_code ASC NULLS LAST) AS rn
        FROM landed_customers WHERE customer_id IS NOT NULL AND customer_id <> ''
    ) WHERE rn = 1
)
"""

UPSERT_CUSTOMER_DIMENSION_SQL = with_mart_tables(_EXPORT_SURVIVORS_CTE + """
SELECT customer_id, customer_name, country, segment, region, email, phone, workbook AS source_workbook FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY export_date DESC, workbook DESC) AS r
    FROM export_rows
) WHERE r = 1
""")

_HISTORY_CTE = _EXPORT_SURVIVORS_CTE + """
, flagged AS (
    SELECT *, row_number() OVER w = 1
              OR (lag(customer_name) OVER w IS DISTINCT FROM customer_name)
              OR (lag(email) OVER w IS DISTINCT FROM email)
              OR (lag(phone) OVER w IS DISTINCT FROM phone)
              OR (lag(city) OVER w IS DISTINCT FROM city)
              OR (lag(segment) OVER w IS DISTINCT FROM segment) AS is_new
    FROM export_rows WINDOW w AS (PARTITION BY customer_id ORDER BY export_date, workbook)
),
history AS (
    SELECT customer_id, export_date AS valid_from,
           lead(export_date) OVER (PARTITION BY customer_id ORDER BY export_date) AS valid_to,
           lead(export_date) OVER (PARTITION BY customer_id ORDER BY export_date) IS NULL AS is_current,
           customer_name, email, phone, city, segment
    FROM flagged WHERE is_new
)
"""

CUSTOMER_HISTORY_SCD2_SQL = with_mart_tables(_HISTORY_CTE + "SELECT * FROM history")

PROFIT_BY_SEGMENT_AT_ORDER_TIME_SQL = with_mart_tables(_HISTORY_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year, h.segment, count(*) AS lines,
       count(*) FILTER (h.segment IS DISTINCT FROM c.segment) AS moved_lines,
       round(sum(profit::DECIMAL(28,2)), 2)::DOUBLE AS total_profit
FROM fact_orders f
JOIN (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY customer_id) AS is_first FROM history) h
  ON f.customer_id = h.customer_id AND (f.order_date >= h.valid_from OR h.is_first)
     AND (f.order_date < h.valid_to OR h.valid_to IS NULL)
JOIN (SELECT * FROM history WHERE is_current) c ON f.customer_id = c.customer_id
WHERE order_date IS NOT NULL
GROUP BY ALL
""")
