"""Entry points: each job reads the raw feeds from a folder of Parquet
tables (``order_lines``, ``customer_sheet``, ``product_catalog``) and
returns its result as a DataFrame. Jobs that store tables take the mart
location from the session (see ``ordermart.plans.mart``)."""

from __future__ import annotations

import logging
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import (
    activity,
    customers,
    history,
    keys,
    landing,
    model,
    modeling,
    profiling,
    quality,
    reports,
    returns,
    sharing,
    sketches,
)
from ordermart.functions.storage import stored
from ordermart.operators.comparison import differing_rows
from ordermart.operators.linkage import link_records
from ordermart.plans.frames import MartFrames, StoredFrames
from ordermart.plans import exports, maintenance
from ordermart.plans.incremental import add_json_delivery
from ordermart.plans.mart import Mart, audit_mart, describe_tables, refresh_mart
from ordermart.plans.publishing import publish_checked_refresh as publish_feeds
from ordermart.sources import json_orders
from ordermart.sources.tables import file_feeds, parquet_feeds, read_table

log = logging.getLogger(__name__)


def _frames(spark: SparkSession, folder: str) -> MartFrames:
    return MartFrames.from_folder(spark, folder)


def _split_frames(spark: SparkSession, folder: str) -> MartFrames:
    """For results that need attributes on every line: Spark can then split a customer with many lines."""
    return _frames(spark, folder).with_stored_dimensions()


def profit_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profit_by_year(_frames(spark, folder).fact)


def profit_by_year_category(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.profit_by_year_category(m.fact, m.dim_products)


def profit_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.profit_by_customer(m.fact, m.dim_customers)


def profit_by_customer_year(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.profit_by_customer_year(m.fact, m.dim_customers)


def order_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_years(_frames(spark, folder).fact)


def profit_by_year_from_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profit_by_year_from_summary(_split_frames(spark, folder).summary)


def orders_missing_phone(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_missing_phone(_split_frames(spark, folder).fact)


def profit_by_segment_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profit_by_segment_region(_split_frames(spark, folder).fact)


def profit_by_ship_mode_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profit_by_ship_mode_year(_frames(spark, folder).fact)


def profit_by_discount_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profit_by_discount_band(_frames(spark, folder).fact)


def monthly_profit_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_profit_by_category(_split_frames(spark, folder).fact)


def profit_rollup_year_category_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.profit_rollup_year_category_subcategory(m.fact, m.dim_products)


def profit_pivot_category_by_year(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.profit_pivot_category_by_year(m.fact, m.dim_products)


def top_customers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.top_customers_per_year(m.fact, m.dim_customers)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.top_products_per_category(m.fact, m.dim_products)


def loss_making_subcategories_by_year(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.loss_making_subcategories_by_year(m.fact, m.dim_products)


def year_over_year_category_profit(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.year_over_year_category_profit(m.fact, m.dim_products)


def running_profit_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.running_profit_by_customer(m.fact, m.dim_customers)


def _mart(spark: SparkSession, location: str | None) -> Mart:
    """The mart at ``location``; without one, a fresh location under the
    session's shared folder, so a run never picks up another run's tables."""
    return Mart(spark, location) if location else Mart.in_session(spark, fresh=True)


def _store(spark: SparkSession, name: str, df: DataFrame, location: str | None = None) -> DataFrame:
    """Write ``df`` as mart table ``name`` (replacing it) and read it back."""
    mart = _mart(spark, location)
    commit = mart.write(name, df)
    return mart.read_path(commit.path)


def land_orders(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _store(spark, "bronze_orders_landing", _frames(spark, folder).landed_orders, location)


def land_customers(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _store(spark, "bronze_customers_landing", _frames(spark, folder).landed_customers, location)


def land_products(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Land the price list; price texts that are not numbers are stored in
    bronze_products_rejected_prices and their count is logged."""
    m = _frames(spark, folder)
    mart = _mart(spark, location)
    rejected = mart.write("bronze_products_rejected_prices", landing.rejected_prices(m.product_catalog))
    log.info("land_products: %d price texts were not numbers", rejected.n)
    return mart.read_path(mart.write("bronze_products_landing", m.landed_products).path)


def build_dim_customers(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _store(spark, "dim_customers", _frames(spark, folder).dim_customers, location)


def build_dim_customer_contacts(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _store(spark, "dim_customers_contact", _frames(spark, folder).dim_contacts, location)


def build_dim_products(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _store(spark, "dim_products_details", _frames(spark, folder).dim_products, location)


def type_order_lines(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Typed order lines. How many texts of each date column did not parse
    is stored as table bronze_orders_unparsed_dates."""
    m = _frames(spark, folder)
    _mart(spark, location).write("bronze_orders_unparsed_dates", model.unparsed_date_counts(m.landed_orders))
    return m.typed_orders


def build_fact_orders(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _store(spark, "fact_orders", _split_frames(spark, folder).fact, location)


def build_profit_summary(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return _store(spark, "fact_profit_summary", _split_frames(spark, folder).summary, location)


def refresh_sales_mart(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Rebuild all eight tables from the feeds in ``folder``; table and n."""
    mart = _mart(spark, location)
    return refresh_mart(spark, parquet_feeds(folder), mart).select("table", "n")


def refresh_mart_from_files(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Rebuild all eight tables from the raw files in the folders ``orders``
    (JSON), ``customers`` (workbooks) and ``products`` (CSV) of ``folder``."""
    feeds = file_feeds(f"{folder}/orders", f"{folder}/customers", f"{folder}/products")
    return refresh_mart(spark, feeds, _mart(spark, location)).select("table", "n")


def add_json_delivery_to_mart(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Load the raw records of table ``order_json`` into the mart at
    ``location``; returns its profit summary afterwards."""
    return add_json_delivery(read_table(spark, folder, "order_json"), Mart(spark, location))


def audit_stored_mart(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Find tables of the mart at ``location`` that differ from what the feeds in ``folder`` give now."""
    return audit_mart(parquet_feeds(folder), Mart(spark, location))


def quarantine_order_lines(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Split the landed orders into tables silver_orders_clean and
    silver_orders_rejected; returns the rejected lines with their problems."""
    m = _frames(spark, folder)
    mart = _mart(spark, location)
    # As stored tables the keys don't stop Spark from splitting a frequent one.
    keys = [stored(m.dim_customers.select("customer_id")), stored(m.dim_products.select("product_id"))]
    judged = stored(quality.order_line_problems(m.landed_orders, *keys))
    mart.write("silver_orders_clean", judged.where("problems = ''").drop("problems"))
    rejected = mart.write("silver_orders_rejected", judged.where("problems <> ''"))
    return mart.read(rejected).select("feed_file", "row_id", "problems")


def landed_row_counts(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Land the three feeds and count each stored landing table."""
    mart = _mart(spark, location)
    m = _frames(spark, folder)
    frames = {"bronze_orders_landing": m.landed_orders, "bronze_customers_landing": m.landed_customers,
              "bronze_products_landing": m.landed_products}
    rows = [(name, mart.write(name, df).n) for name, df in frames.items()]
    return spark.createDataFrame(rows, "table string, n bigint")


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_required_columns(spark, _frames(spark, folder).landing_tables())


def check_customer_id_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_customer_id_unique(_frames(spark, folder).landed_customers)


def check_order_id_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_order_id_not_null(_frames(spark, folder).landed_orders)


def reconcile_customer_profit(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return quality.reconcile_customer_profit(m.landed_orders, m.fact)


def check_year_rows_and_loss(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    return quality.check_year_rows_and_loss(_split_frames(spark, folder).summary, year)


def run_quality_suite(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    received = _frames(spark, folder)
    m = received.with_missing_columns().with_stored_dimensions()
    return quality.run_quality_suite(spark, m.landed_orders, m.landed_customers, m.landed_products,
                                     m.fact, m.summary, year, received.landing_tables())


def bad_order_values_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.bad_order_values_report(_frames(spark, folder).landed_orders)


def duplicate_order_records(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_order_records(_frames(spark, folder).order_lines)


def dedup_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.dedup_order_feed(_frames(spark, folder).order_lines)


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.customer_attribute_conflicts(_frames(spark, folder).landed_customers)


def trimmed_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return profiling.trimmed_key_collisions(m.order_lines, m.customer_sheet, m.product_catalog)


def product_price_spread_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.product_price_spread_by_state(_frames(spark, folder).landed_products)


def line_price_consistency(spark: SparkSession, folder: str) -> DataFrame:
    m = _split_frames(spark, folder)
    return profiling.line_price_consistency(m.fact, m.landed_products)


def contact_completeness_by_region(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return profiling.contact_completeness_by_region(m.dim_customers, m.dim_contacts)


def column_profile_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_frames(spark, folder).order_lines)


def late_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_arrivals_by_month(_frames(spark, folder).order_lines)


def feed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.feed_file_inventory(_frames(spark, folder).order_lines)


def orphan_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return profiling.orphan_order_keys(m.typed_orders, m.dim_customers, m.dim_products)


def referential_integrity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    m = _split_frames(spark, folder)
    return profiling.referential_integrity_by_year(m.fact, m.dim_customers, m.dim_contacts, m.dim_products)


def shipped_before_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.shipped_before_ordered(_frames(spark, folder).typed_orders)


def ship_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.ship_delay_by_mode(_frames(spark, folder).fact)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.order_totals(_frames(spark, folder).fact)


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return customers.customer_lifetime_summary(m.fact, m.dim_customers)


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return customers.repeat_purchase_gaps(m.fact, m.dim_customers)


def first_year_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return customers.first_year_cohort_retention(m.fact, m.dim_customers)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return customers.rfm_scores(m.fact, m.dim_customers)


def new_vs_returning_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return customers.new_vs_returning_customers_by_month(m.fact, m.dim_customers)


def customer_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return customers.customer_rank_in_region(m.fact, m.dim_customers)


def profit_by_country_state(spark: SparkSession, folder: str) -> DataFrame:
    m = _split_frames(spark, folder)
    return customers.profit_by_country_state(m.fact, m.dim_customers)


def basket_product_pairs(spark: SparkSession, folder: str, min_support: int = 3) -> DataFrame:
    return customers.basket_product_pairs(_frames(spark, folder).fact, min_support)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_identity_groups(_frames(spark, folder).dim_contacts)


def summary_for_customer(spark: SparkSession, folder: str, customer_id: str | None = None) -> DataFrame:
    """Summary rows of one customer; without an id, of the smallest known
    customer id."""
    m = _split_frames(spark, folder)
    if customer_id is None:
        customer_id = m.dim_customers.agg(F.min("customer_id")).first()[0]
    return reports.summary_for_customer(m.summary, customer_id)


def land_order_json(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Land the raw JSON order records; unreadable bodies go to the
    quarantine table bronze_order_json_quarantine."""
    mart = _mart(spark, location)
    landed, quarantined = json_orders.land_order_json(read_table(spark, folder, "order_json"))
    held = mart.write("bronze_order_json_quarantine", quarantined)
    log.info("land_order_json: %d unreadable records quarantined", held.n)
    return mart.read_path(mart.write("bronze_order_json_landing", landed).path)


def schema_drift_by_feed_file(spark: SparkSession, folder: str) -> DataFrame:
    return json_orders.schema_drift_by_feed_file(read_table(spark, folder, "order_json"))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_month(_frames(spark, folder).fact)


def approx_profit_percentiles_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    m = _split_frames(spark, folder)
    return sketches.approx_profit_percentiles_by_subcategory(m.fact, m.dim_products)


def frequent_products_sketch(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.frequent_products_sketch(_frames(spark, folder).fact)


def stratified_order_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    m = _frames(spark, folder)
    return MartFrames(sketches.sample_lines(m.order_lines, fraction, seed), m.customer_sheet, m.product_catalog).fact


def net_sales_after_returns(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return returns.net_sales_after_returns(m.order_lines, m.dim_products, read_table(spark, folder, "order_returns"))


def reconcile_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return returns.reconcile_refunds(_frames(spark, folder).order_lines, read_table(spark, folder, "order_returns"))


def discount_profit_slope_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = _split_frames(spark, folder)
    return modeling.discount_profit_slope_by_category(m.fact, m.dim_products)


def profit_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    m = _split_frames(spark, folder)
    return modeling.profit_outlier_lines(m.fact, m.dim_products)


def loss_line_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.loss_line_classifier(_split_frames(spark, folder).fact)


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return modeling.customer_segments_kmeans(m.fact, m.dim_customers)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return modeling.product_recommendations(m.fact, m.dim_customers)


def monthly_profit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    m = _split_frames(spark, folder)
    return modeling.monthly_profit_forecast(m.fact, m.dim_products)


def upsert_customer_dimension(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Merge every customer export, in export-date order, into the stored
    table dim_customers_latest; each merge is committed before the next."""
    mart = _mart(spark, location)
    landed = _frames(spark, folder).landed_customers
    survivors = history.export_survivors(landed).checkpoint(eager=True)
    prior = mart.latest_commits().get("dim_customers_latest")
    dim = mart.read_path(prior.path) if prior else None
    for workbook in history.export_order(landed):
        merged = history.merge_export(dim, survivors.where(F.col("workbook") == workbook))
        dim = mart.read_path(mart.write("dim_customers_latest", merged).path)
    return dim if dim is not None else history.merge_export(None, survivors)


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return history.scd2_history(_frames(spark, folder).landed_customers)


def profit_by_segment_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return history.profit_by_segment_at_order_time(m.fact, history.scd2_history(m.landed_customers))


def write_fact_partitioned_by_month(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    return exports.write_fact_partitioned_by_month(_split_frames(spark, folder).fact, _mart(spark, location))


STANDARD_REPORTS = ["profit_by_year", "profit_by_year_category", "profit_by_customer", "profit_by_customer_year",
                    "order_years"]


def standard_reports(m: MartFrames | StoredFrames) -> dict[str, DataFrame]:
    return {
        "profit_by_year": reports.profit_by_year(m.fact),
        "profit_by_year_category": reports.profit_by_year_category(m.fact, m.dim_products),
        "profit_by_customer": reports.profit_by_customer(m.fact, m.dim_customers),
        "profit_by_customer_year": reports.profit_by_customer_year(m.fact, m.dim_customers),
        "order_years": reports.order_years(m.fact),
    }


def reports_from_stored_mart(spark: SparkSession, location: str) -> DataFrame:
    """The five standard reports over the mart at ``location``, one below the
    other; columns that a report lacks are NULL. No feed is read."""
    found = standard_reports(StoredFrames(Mart(spark, location)))
    columns = {"year": "int", "category": "string", "customer_id": "string", "customer_name": "string", "total_profit": "double"}
    rows = [df.select(F.lit(name).alias("report"), *[
        F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()]) for name, df in found.items()]
    return reduce(DataFrame.union, rows)


def export_report_files(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Export the five standard reports as CSV into a new export folder of
    the mart (``report_exports/<version>/<report>``)."""
    mart = _mart(spark, location)
    return exports.export_reports(spark, standard_reports(_frames(spark, folder)),
                                  mart.next_version_path("report_exports"))


def profit_margin_by_subcategory_year(spark: SparkSession, folder: str) -> DataFrame:
    m = _split_frames(spark, folder)
    return reports.profit_margin_by_subcategory_year(m.fact, m.dim_products)


def weekly_profit_by_ship_mode(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_profit_by_ship_mode(_frames(spark, folder).fact)


def customer_churn_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return customers.customer_churn_by_cohort(m.fact, m.dim_customers)


def basket_pair_lift(spark: SparkSession, folder: str, min_support: int = 3) -> DataFrame:
    return customers.basket_pair_lift(_frames(spark, folder).fact, min_support)


def apply_price_list_to_mart(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Take the price list in ``folder`` into the mart at ``location``; returns its profit summary afterwards."""
    return maintenance.apply_price_list(read_table(spark, folder, "product_catalog"), Mart(spark, location))


def withdraw_cancelled_lines(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Take order lines with a cancellation notice in table ``order_returns``
    out of the mart at ``location``; returns its profit summary afterwards."""
    return maintenance.withdraw_cancelled_lines(read_table(spark, folder, "order_returns"), Mart(spark, location))


def check_stored_mart(spark: SparkSession, location: str, year: int = 2016) -> DataFrame:
    """The eight data-quality checks on the tables of the mart at ``location`` as they are stored."""
    return quality.check_tables(StoredFrames(Mart(spark, location)), year)


def outdated_fact_lines(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Fact lines that a refresh from ``folder`` would add to the mart at
    ``location`` (``issue`` is ``missing``) or take out of it (``outdated``).
    A changed line shows up as both. ``copies`` counts equal lines."""
    fresh = stored(_split_frames(spark, folder).fact)
    found = differing_rows(fresh, Mart(spark, location).table("fact_orders").select(fresh.columns), ["order_id", "product_id"])
    issue = F.when(F.col("more_in") == "left", "missing").otherwise("outdated")
    return found.select(*fresh.columns, issue.alias("issue"), "copies")


def describe_stored_mart(spark: SparkSession, location: str, schema: str = "sales_channel") -> DataFrame:
    """Columns of the eight tables of the mart at ``location``, read by name in ``schema``."""
    return describe_tables(Mart(spark, location, schema))


def stored_summary_for_customer(spark: SparkSession, location: str, customer_id: str) -> DataFrame:
    """One customer's rows of the profit summary stored at ``location``."""
    return reports.summary_for_customer(StoredFrames(Mart(spark, location)).summary, customer_id)


def suggest_keys_for_orphans(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    orphans = profiling.orphan_order_keys(m.typed_orders, m.dim_customers, m.dim_products)
    return keys.suggest_keys_for_orphans(orphans, m.dim_customers, m.dim_products)


def price_list_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    return keys.price_list_dependencies(_frames(spark, folder).landed_products)


def rolling_active_customers(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Different customers of the last 7, 30 and 365 days; the daily sketches
    are stored as table gold_daily_customer_sketches."""
    daily = activity.daily_customer_sketches(_frames(spark, folder).typed_orders)
    return activity.rolling_active_customers(_store(spark, "gold_daily_customer_sketches", daily, location))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    m = _frames(spark, folder)
    return reports.product_abc_classes(m.typed_orders, m.dim_products)


def monthly_profit_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_profit_restatements(_frames(spark, folder).order_lines)


def publish_checked_refresh(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Rebuild the mart at ``location`` and publish the new tables only if the required checks pass."""
    return publish_feeds(spark, parquet_feeds(folder), Mart(spark, location, listed=False))


def link_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customer ids that are probably one person, with the probability."""
    m = _frames(spark, folder)
    people = m.dim_customers.select("customer_id", "customer_name").join(m.dim_contacts, "customer_id")
    return link_records(people, "customer_id", "customer_name", ["email", "phone", "address"])


def shareable_order_lines(spark: SparkSession, folder: str, secret: str | None = None, min_customers: int = 10) -> DataFrame:
    """The fact without personal data. Customer keys stay the same between
    runs with one ``secret``; without one, a new random secret is used."""
    return sharing.shareable_order_lines(_split_frames(spark, folder).fact, secret or secrets.token_hex(32), min_customers)
