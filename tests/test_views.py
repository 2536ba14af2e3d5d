"""Test that hand-written SQL over the registered views returns the same results as the jobs."""

import pytest

import cartwright
from cartwright.cli import sql
from cartwright.sources.readers import register_views
from tests.support import collect_multiset

STATEMENTS = {
    cartwright.customers_by_email: """
        SELECT name, email FROM customer WHERE instr(email, 'customer123') > 0
    """,
    cartwright.orders_on_day: "SELECT count_if(to_date(order_date) = '2023-11-15') FROM orders",
    cartwright.payments_by_order_status: """
        WITH approved AS (SELECT order_id FROM payment WHERE payment_status = 'APPROVED')
        SELECT status, count(*) FROM approved JOIN orders USING (order_id) GROUP BY ALL
    """,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_exports_can_be_queried(spark, awkward_dir, job):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    assert collect_multiset(
        sql(session, awkward_dir, query=STATEMENTS[job])
    ) == collect_multiset(job(spark, awkward_dir))


def test_only_published_warehouse_tables_are_registered_as_views(
    spark, awkward_dir, warehouse
):
    order_items_df = cartwright.build_dated_facts(
        spark, awkward_dir, store_dir=warehouse.root
    )
    warehouse.draft("unfinished", spark.range(1))
    session = spark.newSession()
    expected_views = [
        "dated_order",
        "dated_order_item",
        "dated_order_item_build_quarantine",
    ]
    assert register_views(session, warehouse.root) == expected_views
    assert collect_multiset(session.table("dated_order_item")) == collect_multiset(
        order_items_df
    )
