"""Tests for reports served from the access tables and for incremental updates to those tables."""

from collections import Counter

import pytest

import cartwright
from cartwright.definitions import sql_definition
from cartwright.plans.layouts import access
from cartwright.plans.layouts.served import SERVED_REPORTS
from cartwright.sources.schema import CUSTOMER, FEEDS, IMPORT_LINE, ORDERS, PRODUCT
from tests import brute_force
from tests.metrics import recorded_work
from tests.support import (
    assert_matches_reference_sql,
    collect_multiset,
    data_files,
    append_exports,
    write_exports,
    read_exports,
    run_sql,
    arrow_to_tuples,
)


@pytest.fixture(scope="module")
def built(spark, sample_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("served"))
    cartwright.serve_reports(spark, sample_dir, store_dir=store_dir)
    return store_dir


@pytest.mark.parametrize("report", SERVED_REPORTS.values())
def test_served_report_does_not_read_source_fact_tables(
    spark, sample_dir, built, report
):
    files_before = data_files(built)
    result_df = report(spark, sample_dir, store_dir=built)
    assert_matches_reference_sql(report, result_df, sample_dir)
    assert all(
        built in file or "shop_customer" in file for file in result_df.inputFiles()
    )
    assert data_files(built) == files_before


@pytest.mark.parametrize("name", ["orders_on_day", "orders_in_year", "latest_orders"])
def test_served_range_query_skips_most_orders(spark, sample_dir, built, name):
    with recorded_work(spark) as metrics:
        SERVED_REPORTS[name](spark, sample_dir, store_dir=built).collect()
    assert 0 < metrics.rows_read < len(read_exports(sample_dir, ORDERS)[ORDERS]) / 3


def test_reports_can_be_selected_and_parameterized(spark, sample_dir, built):
    options = {"reports": ["latest_orders"], "parameters": {"latest_orders": {"k": 3}}}
    served_df = cartwright.serve_reports(spark, sample_dir, store_dir=built, **options)
    latest_orders = cartwright.latest_orders(spark, sample_dir, k=3).collect()
    expected = Counter(enumerate((row.order_id for row in latest_orders), 1))
    assert collect_multiset(served_df["position", "order_id"]) == expected
    with pytest.raises(ValueError):
        cartwright.serve_reports(spark, sample_dir, reports=["top_products"])


def test_small_append_sorts_only_new_rows(spark, tmp_path, awkward, warehouse):
    data_dir = write_exports(tmp_path / "in", awkward | {ORDERS: awkward[ORDERS][10:]})
    cartwright.serve_reports(spark, data_dir, store_dir=warehouse.root)
    append_exports(data_dir, {ORDERS: awkward[ORDERS][:10]})
    with recorded_work(spark) as metrics:
        access.ORDERS_BY_CUSTOMER.open(warehouse, data_dir)
    assert metrics.rows_written == 10 and metrics.rows_read < 50
    served_df = cartwright.serve_reports(spark, data_dir, store_dir=warehouse.root)
    assert_matches_reference_sql(cartwright.serve_reports, served_df, data_dir)


def expected_inserts(tables, data_dir):
    """Return the rows the three loads would insert, each evaluated against the given dataset."""
    outcomes = arrow_to_tuples(
        run_sql(data_dir, sql_definition(cartwright.load_with_quarantine))
    )
    loaded_keys = {row[:2] for row in outcomes if row[2] == "loaded"}
    return {
        CUSTOMER: [
            row[2:]
            for row in brute_force.import_customers(tables)
            if row[1] == "loaded"
        ],
        PRODUCT: [
            row[:-1]
            for row in brute_force.import_products(tables)
            if row[-1] == "inserted"
        ],
    } | {
        target_table: [
            row[3:]
            for row in tables[staging_table]
            if (staging_table.name, row[0]) in loaded_keys
        ]
        for staging_table, target_table in FEEDS.items()
    }
