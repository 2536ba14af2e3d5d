import random
from collections import Counter
from decimal import Decimal

import pytest

import cartwright
from cartwright.operators.constraints import ConstraintError, audit_table
from cartwright.plans.layouts.upkeep import compact_table
from cartwright.plans.loads import batches
from cartwright.plans.loads.inserts import insert
from cartwright.plans.loads.rebuild import STATISTICS_TABLE
from cartwright.sources.readers import read_table
from cartwright.sources.schema import (
    CUSTOMER,
    DATED_ORDER,
    DATED_ORDER_ITEM,
    FEEDS,
    IMPORT_LINE,
    ORDER_ITEM,
    ORDERS,
    PAYMENT,
    PRODUCT,
    STAGED_ORDER,
    STAGED_ORDER_ITEM,
    STAGED_PAYMENT,
    STORE,
)
from cartwright.sources.warehouse import WriteStep
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    assert_matches_reference_sql,
    collect_multiset,
    data_files,
    append_exports,
    write_exports,
    read_exports,
    collect_rows,
    utc,
)

NOON = utc("2024-06-01T12:00")
TEN = Decimal("10.00")
# A synthetic dataset that satisfies every constraint.
VALID_TABLES = {
    CUSTOMER: [
        (1, "Ana", "ana@shop.test", "Aldea", NOON),
        (2, "Bo", "bo@shop.test", "Cerro", NOON),
    ],
    PRODUCT: [(1, "Lamp", "Hogar", Decimal("0.00"))],
    ORDERS: [(1, 1, NOON, "PAID", TEN)],
    ORDER_ITEM: [(1, 1, 1, 1, TEN)],
    PAYMENT: [(1, 1, NOON, "CARD", "APPROVED")],
}


def read_stored_multisets(warehouse, tables=STORE):
    return {
        table.name: collect_multiset(warehouse.read(table.name)) for table in tables
    }


def to_multisets(tables):
    return {table.name: Counter(rows) for table, rows in tables.items()}


def test_audit_counts_each_invalid_row_once(spark, tmp_path):
    items = [
        (1, 1, 1, 1, TEN),
        (2, 1, 1, 1, TEN),
        (2, 1, 1, 1, TEN),
        (3, 9, 9, 0, -TEN),
    ]
    items += [(None, 1, 1, 1, TEN), (4, None, 1, 1, TEN)]
    data_dir = write_exports(tmp_path, VALID_TABLES | {ORDER_ITEM: items})
    assert audit_table(
        ORDER_ITEM, lambda table: read_table(spark, data_dir, table)
    ) == (6, 5)


def test_insert_casts_types_applies_defaults_and_is_atomic(spark, warehouse):
    def make_customers(first_id, last_id, *extra_exprs):
        columns = [
            "int(id) AS customer_id",
            "id AS name",
            "'' AS email",
            "'Aldea' AS city",
        ]
        return spark.range(first_id, last_id + 1).selectExpr(*columns, *extra_exprs)

    def make_order(customer_id, status):
        values = f"(1, {customer_id}, '2024-06-01T12:00:00Z', '{status}', 9.995)"
        return spark.sql(f"VALUES {values}").toDF(*ORDERS.columns)

    for _ in range(2):
        insert(
            warehouse,
            CUSTOMER,
            make_customers(1, 2),
            load_time=NOON,
            step=WriteStep("first", 1),
        )
    for table, invalid_df in [
        (CUSTOMER, make_customers(2, 3)),
        (CUSTOMER, make_customers(3, 3, "NULL AS created_at")),
        (ORDERS, make_order(3, "PAID")),
        (ORDERS, make_order(1, "LOST")),
    ]:
        with pytest.raises(ConstraintError):
            insert(warehouse, table, invalid_df)
    with pytest.raises(ValueError, match="colour"):
        insert(warehouse, CUSTOMER, make_customers(3, 3, "1 AS colour"))
    insert(warehouse, ORDERS, make_order(1, "PAID"))
    expected = {
        CUSTOMER: [(n, str(n), "", "Aldea", NOON) for n in (1, 2)],
        ORDERS: VALID_TABLES[ORDERS],
    }
    assert read_stored_multisets(warehouse, expected) == to_multisets(expected)


def test_table_without_primary_key_accepts_duplicates_and_nulls(spark, warehouse):
    insert(warehouse, DATED_ORDER_ITEM, spark.range(2).selectExpr("-1 AS quantity"))
    assert collect_multiset(warehouse.read(DATED_ORDER_ITEM.name)) == {
        (None, None, -1, None, None): 2
    }


def test_rebuild_truncates_only_invalid_table_and_its_children(
    spark, tmp_path, warehouse, stop_before
):
    valid_dir = write_exports(tmp_path / "tidy", VALID_TABLES)
    stop_before(ORDER_ITEM.name)
    with pytest.raises(SimulatedCrash):
        cartwright.rebuild_store(spark, valid_dir, store_dir=warehouse.root)
    cartwright.rebuild_store(spark, valid_dir, store_dir=warehouse.root)
    assert read_stored_multisets(warehouse) == to_multisets(VALID_TABLES)
    assert warehouse.read(STATISTICS_TABLE).count() == sum(
        len(table.columns) for table in STORE
    )

    invalid_dir = write_exports(
        tmp_path / "spoiled",
        VALID_TABLES | {PRODUCT: [*VALID_TABLES[PRODUCT], (2, "", "", -TEN)]},
    )
    result = cartwright.rebuild_store(spark, invalid_dir, store_dir=warehouse.root)
    assert_matches_reference_sql(cartwright.rebuild_store, result, invalid_dir)
    assert read_stored_multisets(warehouse) == to_multisets(
        VALID_TABLES | {PRODUCT: [], ORDER_ITEM: []}
    )


@pytest.mark.parametrize("job", [cartwright.rebuild_store, cartwright.sample_store])
def test_rejects_same_source_and_target_directory(spark, warehouse, job):
    with pytest.raises(ValueError):
        job(spark, f"file:{warehouse.root}/", store_dir=warehouse.root)


@pytest.mark.parametrize(
    "table", ["orders", "payment-load-journal", "order_item-load-quarantine"]
)
def test_staged_rows_are_loaded_or_quarantined_exactly_once(
    spark, awkward, awkward_dir, warehouse, stop_before, table
):
    job = cartwright.load_with_quarantine
    stop_before(table, after=table == "orders")
    with pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, store_dir=warehouse.root)
    result = job(spark, awkward_dir, store_dir=warehouse.root)
    assert_matches_reference_sql(job, result, awkward_dir)

    outcomes = {
        (name, row_id): outcome for name, row_id, outcome in collect_rows(result)
    }
    for staged, target in FEEDS.items():
        classified = [(*row, outcomes[staged.name, row[0]]) for row in awkward[staged]]
        loaded = [row[3:-1] for row in classified if row[-1] == "loaded"]
        assert loaded and collect_multiset(warehouse.read(target.name)) == Counter(
            [*awkward[target], *loaded]
        )
        quarantine_df = warehouse.read(f"{target.name}-load-quarantine")
        assert collect_multiset(quarantine_df) == Counter(
            row for row in classified if row[-1] != "loaded"
        )


def test_upsert_reapplies_same_feed_after_rebuild(spark, tmp_path, warehouse):
    feed = {STAGED_ORDER: [(1, 1, NOON, 2, 1, NOON, "PAID", TEN)]}
    data_dir = write_exports(tmp_path / "in", VALID_TABLES | feed)
    cartwright.upsert_orders(spark, data_dir, store_dir=warehouse.root)
    cartwright.rebuild_store(spark, data_dir, store_dir=warehouse.root)
    assert warehouse.read(ORDERS.name).count() == 1
    cartwright.upsert_orders(spark, data_dir, store_dir=warehouse.root)
    assert warehouse.read(ORDERS.name).count() == 2


def split_feed(output_dir, tables):
    """Export the tables with every other staged order; return the directory and remaining feed.

    The remaining feed also contains older versions of orders.
    """
    initial = tables[STAGED_ORDER][::2]
    remaining = tables[STAGED_ORDER][1::2]
    return write_exports(output_dir, tables | {STAGED_ORDER: initial}), {
        STAGED_ORDER: remaining
    }


def test_incremental_upserts_match_single_upsert(
    spark, tmp_path, awkward, awkward_dir, warehouse, stop_before
):
    data_dir, remaining_feed = split_feed(tmp_path / "in", awkward)
    stop_before(ORDERS.name)
    with pytest.raises(SimulatedCrash):
        cartwright.upsert_orders(spark, data_dir, store_dir=warehouse.root)
    append_exports(data_dir, remaining_feed)
    result = collect_multiset(
        cartwright.upsert_orders(spark, data_dir, store_dir=warehouse.root)
    )
    single_upsert_df = cartwright.upsert_orders(spark, awkward_dir)
    assert result == collect_multiset(single_upsert_df)
    assert collect_multiset(warehouse.read(ORDERS.name)) == collect_multiset(
        single_upsert_df.drop("action")
    )
    reasons = {
        row.reason for row in warehouse.read("orders-upsert-quarantine").collect()
    }
    assert reasons == {"missing", "out_of_range", "bad_status", "orphan"}

    files = data_files(warehouse.root)
    assert (
        collect_multiset(
            cartwright.upsert_orders(spark, data_dir, store_dir=warehouse.root)
        )
        == result
    )
    assert data_files(warehouse.root) == files


def test_incremental_city_sales_refresh_matches_full_recompute(
    spark, tmp_path, awkward, warehouse, stop_before
):
    job = cartwright.refresh_city_sales
    data_dir, remaining_feed = split_feed(tmp_path / "in", awkward)
    stop_before("city_sales", after=1)
    with pytest.raises(SimulatedCrash):
        job(spark, data_dir, store_dir=warehouse.root)
    append_exports(data_dir, remaining_feed)
    assert_matches_reference_sql(
        job, job(spark, data_dir, store_dir=warehouse.root), data_dir
    )
    files = data_files(warehouse.root)
    assert_matches_reference_sql(
        job, job(spark, data_dir, store_dir=warehouse.root), data_dir
    )
    assert data_files(warehouse.root) == files
    append_exports(data_dir, {ORDERS: [(-5, 12345, NOON, "PAID", TEN)]})
    assert_matches_reference_sql(
        job, job(spark, data_dir, store_dir=warehouse.root), data_dir
    )


def test_month_partition_append_preserves_existing_files_and_is_idempotent(
    spark, awkward, awkward_dir, warehouse, stop_before
):
    job = cartwright.append_to_month_partitions
    table_name = "dated_order_by_month"
    stop_before(table_name, after=1)
    with pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, store_dir=warehouse.root)
    files_before = set(warehouse.read(table_name).inputFiles())
    for _ in range(2):
        assert_matches_reference_sql(
            job, job(spark, awkward_dir, store_dir=warehouse.root), awkward_dir
        )
    assert files_before < set(warehouse.read(table_name).inputFiles())
    total_rows = (
        warehouse.read(table_name).count()
        + warehouse.read(f"{table_name}-append-quarantine").count()
    )
    assert total_rows == len(awkward[DATED_ORDER]) + len(awkward[STAGED_ORDER])


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_customer_import_matches_reference_parser(
    spark, request, warehouse, stop_before, shop
):
    data_dir = request.getfixturevalue(shop)
    tables = read_exports(data_dir, CUSTOMER, IMPORT_LINE)
    expected = brute_force.import_customers(tables)
    assert len({row[1] for row in expected}) == 5
    stop_before("customer-import-quarantine")
    with pytest.raises(SimulatedCrash):
        cartwright.import_customers_csv(spark, data_dir, store_dir=warehouse.root)
    result = cartwright.import_customers_csv(spark, data_dir, store_dir=warehouse.root)
    assert collect_multiset(result) == Counter(expected)

    loaded = [row[2:] for row in expected if row[1] == "loaded"]
    assert collect_multiset(warehouse.read(CUSTOMER.name)) == Counter(
        tables[CUSTOMER] + loaded
    )
    lines_by_id = {row[0]: row[2:] for row in tables[IMPORT_LINE]}
    assert collect_multiset(warehouse.read("customer-import-quarantine")) == Counter(
        (line_id, *lines_by_id[line_id], outcome)
        for line_id, outcome, *_ in expected
        if outcome != "loaded"
    )


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_product_import_matches_reference_parser(spark, request, warehouse, shop):
    data_dir = request.getfixturevalue(shop)
    expected = brute_force.import_products(read_exports(data_dir, PRODUCT, IMPORT_LINE))
    for _ in range(2):
        result = cartwright.import_products_csv(
            spark, data_dir, store_dir=warehouse.root
        )
        assert collect_multiset(result) == Counter(expected)
        assert collect_multiset(warehouse.read(PRODUCT.name)) == Counter(
            row[:-1] for row in expected
        )


def test_append_batches_matches_sequential_inserts(spark, sample_dir, warehouse):
    expected_outcomes, expected_tables = brute_force.append_batches(
        read_exports(sample_dir, *STORE, *FEEDS)
    )
    result = cartwright.append_batches(spark, sample_dir, store_dir=warehouse.root)
    assert collect_multiset(result) == Counter(expected_outcomes)
    assert read_stored_multisets(warehouse) == to_multisets(expected_tables)


def test_append_batches_handles_dependencies_across_batch_groups(
    spark, tmp_path, warehouse, stop_before
):
    rng = random.Random(5)
    batch_ids = range(-3, batches.MAX_BATCHES_PER_GROUP + 20)

    def random_key():
        return rng.choice([None, *range(1, 70)])

    def make_feed(make_payload):
        row_batch_ids = [
            batch_id for batch_id in batch_ids for _ in range(rng.choice([0, 1, 1, 2]))
        ]
        return [
            (row_id, batch_id, NOON, *make_payload())
            for row_id, batch_id in enumerate(row_batch_ids)
        ]

    tables = VALID_TABLES | {
        STAGED_ORDER: make_feed(
            lambda: (
                random_key(),
                rng.choice([1] * 9 + [3]),
                NOON,
                rng.choice(["PAID"] * 9 + [""]),
                TEN,
            )
        ),
        STAGED_ORDER_ITEM: make_feed(
            lambda: (random_key(), random_key(), 1, rng.randrange(9), TEN)
        ),
        STAGED_PAYMENT: make_feed(
            lambda: (random_key(), random_key(), NOON, "CARD", "APPROVED")
        ),
    }
    tables[STAGED_ORDER] += [
        (row_id, 500, NOON, 99, 1, NOON, "PAID", TEN) for row_id in (-1, -2)
    ]
    data_dir = write_exports(tmp_path / "in", tables)
    expected_outcomes, expected_tables = brute_force.append_batches(tables)

    stop_before(PAYMENT.name, after=1)
    with pytest.raises(SimulatedCrash):
        cartwright.append_batches(spark, data_dir, store_dir=warehouse.root)
    stop_before(ORDERS.name)
    with pytest.raises(SimulatedCrash):
        cartwright.append_batches(spark, data_dir, store_dir=warehouse.root)
    compact_table(spark, warehouse.root, table="orders-batches-journal")
    result = cartwright.append_batches(spark, data_dir, store_dir=warehouse.root)
    assert collect_multiset(result) == Counter(expected_outcomes)
    assert read_stored_multisets(warehouse) == to_multisets(expected_tables)
    journal_rows = warehouse.read("orders-batches-journal").collect()
    assert all((row.reason is None) == row.appended for row in journal_rows)
    reasons = {"missing", "out_of_range", "bad_status", "orphan", "duplicate_key"}
    assert reasons <= {row.reason for row in journal_rows}


def test_rejects_rows_added_to_batch_after_validation(
    spark, tmp_path, warehouse, stop_before
):
    feed = {STAGED_ORDER: [(1, 1, NOON, 2, 1, NOON, "PAID", TEN)]}
    data_dir = write_exports(tmp_path / "in", VALID_TABLES | feed)
    stop_before(ORDERS.name, after=1)
    with pytest.raises(SimulatedCrash):
        cartwright.append_batches(spark, data_dir, store_dir=warehouse.root)
    append_exports(data_dir, {STAGED_ORDER: [(2, 1, NOON, 3, 1, NOON, "LOST", TEN)]})
    with pytest.raises(ConstraintError):
        cartwright.append_batches(spark, data_dir, store_dir=warehouse.root)
    assert read_stored_multisets(warehouse) == to_multisets(VALID_TABLES)


def test_sample_includes_all_rows_related_to_sampled_customers(
    spark, tmp_path, sample_dir, warehouse
):
    source = read_exports(sample_dir, *STORE)
    result = collect_rows(
        cartwright.sample_store(spark, sample_dir, store_dir=warehouse.root)
    )
    sampled_ids = {row[0] for row in result}
    expected_size = len(source[CUSTOMER]) / 10
    assert abs(len(sampled_ids) - expected_size) <= 5 * expected_size**0.5 + 5

    customer_by_order = {
        row[0]: row[1] for row in source[ORDERS] if row[1] in sampled_ids
    }
    expected_tables = {
        CUSTOMER: [row for row in source[CUSTOMER] if row[0] in sampled_ids],
        PRODUCT: source[PRODUCT],
        ORDERS: [row for row in source[ORDERS] if row[0] in customer_by_order],
        ORDER_ITEM: [row for row in source[ORDER_ITEM] if row[1] in customer_by_order],
        PAYMENT: [row for row in source[PAYMENT] if row[1] in customer_by_order],
    }
    assert read_stored_multisets(warehouse) == to_multisets(expected_tables)
    counts = [Counter(customer_by_order.values())]
    counts += [
        Counter(customer_by_order[row[1]] for row in expected_tables[table])
        for table in (ORDER_ITEM, PAYMENT)
    ]
    assert Counter(result) == Counter(
        (c, *(count[c] for count in counts)) for c in sampled_ids
    )
    repartitioned_dir = write_exports(tmp_path / "recut", source, files=5)
    assert collect_multiset(
        cartwright.sample_store(spark, repartitioned_dir)
    ) == Counter(result)
