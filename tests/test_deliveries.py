"""Incremental loads produce the same store as a full load, however the input is delivered."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import cartwright
from cartwright.operators.constraints import ConstraintError
from cartwright.sources.schema import (
    DATED_ORDER,
    DATED_ORDER_ITEM,
    FEEDS,
    IMPORT_LINE,
    ORDERS,
    STAGED_ORDER,
    STORE,
)
from cartwright.sources.warehouse import Warehouse
from tests.metrics import recorded_work
from tests.support import (
    SimulatedCrash,
    assert_matches_reference_sql,
    collect_multiset,
    append_exports,
    write_exports,
    read_exports,
    to_arrow,
    utc,
)
from tests.test_loads import NOON, TEN, VALID_TABLES


def split_deliveries(data_dir, tables, *to_split):
    """Export the tables, withholding alternate rows of `to_split`.

    Return the export directory and the withheld rows for a later delivery.
    """
    first = {table: tables[table][::2] for table in to_split}
    return write_exports(data_dir, tables | first), {
        table: tables[table][1::2] for table in to_split
    }


def read_warehouse_contents(warehouse):
    """Return the rows of all data and quarantine tables, excluding journals and change logs."""
    names = [
        name
        for name in warehouse.names()
        if not name.endswith(("-journal", "-changes"))
    ]
    return {name: collect_multiset(warehouse.read(name)) for name in names}


@pytest.mark.parametrize(
    "job, stopped_at",
    [
        (cartwright.load_with_quarantine, "order_item-load-quarantine"),
        (cartwright.upsert_orders, "orders"),
        (cartwright.append_to_month_partitions, "dated_order_by_month"),
        (cartwright.import_customers_csv, "customer"),
        (cartwright.import_products_csv, "product-import-changes"),
    ],
)
def test_incremental_load_with_crash_matches_full_load(
    spark, tmp_path, awkward, warehouse, stop_before, job, stopped_at
):
    """Rows arrive out of order: children before parents, and newer versions before older ones."""
    data_dir, second_delivery = split_deliveries(
        tmp_path / "in", awkward, *FEEDS, IMPORT_LINE
    )
    job(spark, data_dir, store_dir=warehouse.root)
    append_exports(data_dir, second_delivery)
    stop_before(stopped_at)
    with pytest.raises(SimulatedCrash):
        job(spark, data_dir, store_dir=warehouse.root)

    baseline = Warehouse(spark, str(tmp_path / "clean"))
    expected = collect_multiset(job(spark, data_dir, store_dir=baseline.root))
    assert collect_multiset(job(spark, data_dir, store_dir=warehouse.root)) == expected
    assert read_warehouse_contents(warehouse) == read_warehouse_contents(baseline)


@pytest.mark.parametrize(
    "job", [cartwright.load_with_quarantine, cartwright.upsert_orders]
)
def test_rebuild_clears_state_from_previous_loads(spark, tmp_path, warehouse, job):
    def rebuild_and_load(store_dir):
        cartwright.rebuild_store(spark, data_dir, store_dir=store_dir)
        return collect_multiset(job(spark, data_dir, store_dir=store_dir))

    feed = [
        (1, 1, NOON, 2, 1, NOON, "PAID", TEN),
        (2, 1, NOON, 3, 1, NOON, "LOST", TEN),
    ]
    data_dir = write_exports(tmp_path / "in", VALID_TABLES | {STAGED_ORDER: feed})
    first_run = rebuild_and_load(warehouse.root), read_warehouse_contents(warehouse)
    assert (
        rebuild_and_load(warehouse.root),
        read_warehouse_contents(warehouse),
    ) == first_run


def test_late_arriving_row_in_processed_batch_raises(spark, tmp_path, warehouse):
    feed = {STAGED_ORDER: [(1, 1, NOON, 2, 1, NOON, "PAID", TEN)]}
    data_dir = write_exports(tmp_path / "in", VALID_TABLES | feed)
    cartwright.append_batches(spark, data_dir, store_dir=warehouse.root)
    append_exports(data_dir, {STAGED_ORDER: [(2, 1, NOON, 3, 1, NOON, "PAID", TEN)]})
    with pytest.raises(ConstraintError, match="batch 1 of staged_order .* now has 2"):
        cartwright.append_batches(spark, data_dir, store_dir=warehouse.root)


def test_single_row_upsert_rewrites_one_key_range(
    spark, tmp_path, sample_dir, warehouse
):
    tables = read_exports(sample_dir, *STORE[:3], STAGED_ORDER)
    data_dir = write_exports(tmp_path / "in", tables)
    cartwright.upsert_orders(spark, data_dir, store_dir=warehouse.root)
    old_files = set(warehouse.read(ORDERS.name).inputFiles())
    correction = (
        -1,
        15,
        utc("2026-02-01T00:00"),
        *min(tables[ORDERS])[:4],
        Decimal("0.01"),
    )
    append_exports(data_dir, {STAGED_ORDER: [correction]})
    with recorded_work(spark) as metrics:
        result_df = cartwright.upsert_orders(spark, data_dir, store_dir=warehouse.root)
    assert (
        len(old_files - set(warehouse.read(ORDERS.name).inputFiles()))
        == 1
        < len(old_files)
    )
    assert metrics.rows_written < len(tables[ORDERS]) / 3
    assert_matches_reference_sql(cartwright.upsert_orders, result_df, data_dir)


def test_source_rewrite_reloads_partitions_unless_rows_would_be_lost(
    spark, tmp_path, warehouse
):
    def rewrite_source(*order_ids):
        rows = [(order_id, 1, date(2024, 6, 1), "PAID", TEN) for order_id in order_ids]
        (file,) = Path(data_dir, "dated_order.parquet").iterdir()
        pq.write_table(to_arrow(DATED_ORDER.schema, rows), file)

    data_dir = write_exports(
        tmp_path / "in", {STAGED_ORDER: [(1, 1, NOON, 9, 1, NOON, "PAID", TEN)]}
    )
    for order_ids in [(1, 2), (3,)]:
        rewrite_source(*order_ids)
        cartwright.revenue_by_status_partitioned(
            spark, data_dir, store_dir=warehouse.root
        )
    cartwright.append_to_month_partitions(spark, data_dir, store_dir=warehouse.root)
    rewrite_source(4, 5)
    with pytest.raises(ConstraintError, match="partition it again"):
        cartwright.revenue_by_status_partitioned(
            spark, data_dir, store_dir=warehouse.root
        )
    assert collect_multiset(
        warehouse.read("dated_order_by_month").select("order_id")
    ) == {(3,): 1, (9,): 1}
