"""Laws of the mart: results do not depend on input order or partitioning,
dimension keys are unique, and the cross-check reports agree."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordermart.operators import reports
from ordermart.plans.frames import MartFrames


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def frames(spark, data_root):
    return MartFrames.from_folder(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def shuffled(spark, frames):
    def scramble(df, n):
        return df.repartition(n).orderBy(F.rand(7)).repartition(n + 2)

    return MartFrames(scramble(frames.order_lines, 5), scramble(frames.customer_sheet, 3),
                      scramble(frames.product_catalog, 4))


@pytest.mark.parametrize("name", ["dim_customers", "dim_contacts", "dim_products", "summary"])
def test_results_ignore_input_order_and_partitioning(frames, shuffled, name):
    assert _rows(getattr(frames, name)) == _rows(getattr(shuffled, name))


def test_dimension_keys_unique(frames):
    for dim, key in [(frames.dim_customers, "customer_id"), (frames.dim_contacts, "customer_id"),
                     (frames.dim_products, "product_id")]:
        assert dim.count() == dim.select(key).distinct().count()
        assert dim.where(F.col(key).isNull() | (F.col(key) == "")).count() == 0


def test_fact_keeps_every_typed_line(frames):
    kept = frames.landed_orders.where("customer_id IS NOT NULL AND product_id IS NOT NULL").count()
    assert frames.fact.count() == kept == frames.typed_orders.count()


def test_yearly_report_equals_summary_reaggregation(frames):
    assert _rows(reports.profit_by_year(frames.fact)) == _rows(reports.profit_by_year_from_summary(frames.summary))


def test_order_years_equal_report_years(frames):
    assert [r.year for r in reports.order_years(frames.fact).collect()] == \
        [r.year for r in reports.profit_by_year(frames.fact).collect()]
