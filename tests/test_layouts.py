from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import cartwright
from cartwright.functions.dates import Period
from cartwright.operators.constraints import ConstraintError
from cartwright.plans.layouts import access
from cartwright.plans.layouts.upkeep import compact_table
from cartwright.sources.months import MonthTable
from cartwright.sources.readers import SourceSnapshot
from cartwright.sources.schema import (
    DATED_ORDER,
    DATED_ORDER_ITEM,
    ORDER_ITEM,
    ORDERS,
    PAYMENT,
    STAGED_ORDER,
)
from cartwright.sources.warehouse import WriteStep
from tests.support import (
    SimulatedCrash,
    assert_matches_reference_sql,
    collect_multiset,
    data_files,
    append_exports,
    write_exports,
    get_query_plan,
    read_exports,
    collect_rows,
    count_scanned_rows,
    arrow_to_tuples,
)


def partitions_read(df):
    return {file.split("partition_name=")[1].split("/")[0] for file in df.inputFiles()}


@pytest.mark.parametrize(
    "start, end, partitions",
    [
        ("2024-06-01", "2024-07-01", {"2024_06"}),
        ("2024-05-31", "2024-08-01", {"2024_05", "2024_06", "2024_07"}),
        ("2024-07-15", "2024-08-15", {"2024_07", "default"}),
        ("2024-04-30", "2024-05-01", {"default"}),
        ("2024-06-15", "2024-06-15", set()),
    ],
)
def test_date_range_read_prunes_partitions(
    spark, awkward, awkward_dir, start, end, partitions
):
    result_df = cartwright.read_month_range(spark, awkward_dir, start=start, end=end)
    assert partitions_read(result_df) == partitions
    assert collect_multiset(result_df.drop("partition_name")) == Counter(
        row
        for row in awkward[DATED_ORDER_ITEM]
        if row[4] and start <= str(row[4]) < end
    )


def test_partitioned_reports_use_stored_month_list(spark, awkward_dir, warehouse):
    store_options = {"store_dir": warehouse.root}
    cartwright.partition_by_month(spark, awkward_dir, **store_options)
    cartwright.partition_by_month(
        spark, awkward_dir, months=["2024-08"], **store_options
    )
    for month, partition in [("2024-08", "2024_08"), ("2024-06", "default")]:
        options = store_options | {"month": month}
        products_df = cartwright.top_products_in_month_partitioned(
            spark, awkward_dir, **options
        )
        revenue_df = cartwright.revenue_by_status_partitioned(
            spark, awkward_dir, **options
        )
        assert (
            partitions_read(products_df) == partitions_read(revenue_df) == {partition}
        )
        unpartitioned_df = cartwright.top_products_in_month(
            spark, awkward_dir, month=month
        )
        assert collect_rows(products_df) == collect_rows(unpartitioned_df)


def test_partitioning_fails_on_duplicate_order_key(spark, tmp_path, warehouse):
    data_dir = write_exports(
        tmp_path / "in", {DATED_ORDER: [(1, None, date(2024, 6, 1), None, None)] * 2}
    )
    with pytest.raises(ConstraintError):
        cartwright.partition_by_month(spark, data_dir, store_dir=warehouse.root)
    assert not warehouse.names()


def test_splitting_default_partition_leaves_other_partitions_untouched(
    spark, awkward, awkward_dir, warehouse, stop_before
):
    job = cartwright.split_default_partition
    table = MonthTable.open(warehouse, DATED_ORDER_ITEM, awkward_dir)
    month_files = {file for file in table.read().inputFiles() if "=default" not in file}
    stop_before(table.name)
    with pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, store_dir=warehouse.root)
    job(spark, awkward_dir, store_dir=warehouse.root)
    files = data_files(warehouse.root)
    assert_matches_reference_sql(
        job, job(spark, awkward_dir, store_dir=warehouse.root), awkward_dir
    )
    assert data_files(warehouse.root) == files
    assert month_files < set(table.read().inputFiles())
    assert collect_multiset(table.read().drop("partition_name")) == Counter(
        awkward[DATED_ORDER_ITEM]
    )
    assert partitions_read(table.read_period(Period.month("2024-10"))) == {"2024_10"}


def test_dated_facts_load_or_quarantine_every_order_item(
    spark, awkward, awkward_dir, warehouse
):
    for _ in range(2):
        facts_df = cartwright.build_dated_facts(
            spark, awkward_dir, store_dir=warehouse.root
        )
    quarantined_rows = warehouse.read("dated_order_item-build-quarantine").collect()
    assert facts_df.count() + len(quarantined_rows) == len(awkward[ORDER_ITEM])
    assert {row.reason for row in quarantined_rows} == {"orphan", "price_too_wide"}
    assert cartwright.check_dated_lines(spark, warehouse.root).isEmpty()


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_date_clustered_files_are_disjoint_balanced_and_complete(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    orders = read_exports(data_dir, ORDERS)[ORDERS]
    files = sorted(collect_rows(cartwright.cluster_orders_by_date(spark, data_dir)))
    assert [file[0] for file in files] == list(range(1, len(files) + 1)) and len(
        files
    ) > 1
    assert all(previous[2] < current[1] for previous, current in zip(files, files[1:]))
    assert sum(file[3] for file in files) == len(orders)
    max_rows_per_timestamp = max(Counter(order[2] for order in orders).values())
    for _, min_date, max_date, row_count, sales in files:
        amounts = [order[4] for order in orders if min_date <= order[2] <= max_date]
        assert (row_count, sales) == (len(amounts), sum(amounts))
        assert row_count <= 2 * len(orders) / len(files) + max_rows_per_timestamp


def test_selective_reads_of_sorted_tables_skip_most_rows(
    spark, sample_dir, warehouse, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 8)
    cartwright.build_access_tables(spark, sample_dir, store_dir=warehouse.root)
    cartwright.cluster_orders_by_date(spark, sample_dir, store_dir=warehouse.root)
    day_predicate = Period.day("2023-11-15").holds_instant("order_date")
    for name, predicate in {
        "orders_in_date_ranges": day_predicate,
        "orders_by_date": day_predicate,
        "orders_by_date_customer": day_predicate,
        "orders_by_customer": col("customer_id") == 12345,
        "lines_by_product": col("product_id") == 507,
        "payments_by_status": col("payment_status") == "EXPIRED",
        "email_trigrams": col("trigram") == "123",
    }.items():
        df = warehouse.read(name)
        assert 0 < count_scanned_rows(df.filter(predicate)) < df.count() / 3, name


def test_skewed_key_spans_adjacent_sorted_files(
    awkward, awkward_dir, warehouse, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 9)
    access.ORDERS_BY_CUSTOMER.open(warehouse, awkward_dir)
    rows_by_file = [
        arrow_to_tuples(pq.ParquetFile(file).read())
        for file in sorted(data_files(warehouse.root))
    ]
    expected = sorted(
        awkward[ORDERS], key=lambda row: (row[1], -row[2].timestamp(), row[0])
    )
    assert [row for file_rows in rows_by_file for row in file_rows] == expected
    assert max(map(len, rows_by_file)) < len(expected) / 5


def test_only_incomplete_or_stale_access_tables_are_built(
    spark, tmp_path, awkward, warehouse, stop_before
):
    job = cartwright.build_access_tables
    data_dir = write_exports(tmp_path / "in", awkward)

    def get_rebuilt_tables():
        return {
            name for name in warehouse.names() if warehouse.version(name).number > 1
        }

    stop_before("lines_by_product")
    with pytest.raises(SimulatedCrash):
        job(spark, data_dir, store_dir=warehouse.root)
    assert_matches_reference_sql(
        job, job(spark, data_dir, store_dir=warehouse.root), data_dir
    )
    assert not get_rebuilt_tables()
    append_exports(data_dir, {PAYMENT: [(-1, *awkward[PAYMENT][0][1:])]})
    job(spark, data_dir, store_dir=warehouse.root, category="Hogar")
    assert get_rebuilt_tables() == {"payments_by_status", "category_products"}
    assert (
        job(spark, data_dir, store_dir=warehouse.root, tables=["orders_by_id"]).count()
        == 1
    )
    with pytest.raises(ValueError):
        job(spark, data_dir, tables=["orders_by_colour"])


def test_verification_detects_corrupted_access_table(spark, awkward_dir, warehouse):
    table = access.ORDERS_BY_ID
    truncated = warehouse.draft(table.name, table.open(warehouse, awkward_dir).limit(5))
    warehouse.publish(
        table.name, truncated, properties=warehouse.version(table.name).properties
    )
    result_df = cartwright.verify_access_tables(
        spark, awkward_dir, store_dir=warehouse.root
    )
    checks = result_df.collect()
    assert len(checks) == 6 and all(row.first_rows for row in checks)
    assert [row.report for row in checks if not row.agree] == [
        "payments_by_order_status"
    ]


def test_bucketed_tables_join_without_shuffle(spark, sample_dir, warehouse, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    job = cartwright.colocate_orders_and_payments
    for _ in range(2):
        result_df = job(spark, sample_dir, store_dir=warehouse.root)
    plan = get_query_plan(result_df)
    assert "Exchange" not in plan[plan.index("Join") :]
    assert_matches_reference_sql(job, result_df, sample_dir)
    assert not spark.catalog.listTables()
    for file in data_files(f"{warehouse.root}/bucketed_payments"):
        rows = arrow_to_tuples(pq.ParquetFile(file).read())
        assert rows == sorted(rows)


def test_compaction_merges_only_small_files_and_preserves_state(
    spark, awkward_dir, warehouse
):
    warehouse.append("numbers", spark.range(100_000, numPartitions=1))
    (large_folder,) = warehouse.version("numbers").folders
    items = MonthTable(warehouse, DATED_ORDER_ITEM)
    items.replace(
        SourceSnapshot(spark, awkward_dir, DATED_ORDER_ITEM), months=["2024-08"]
    )
    for batch_id in range(3):
        warehouse.append("numbers", spark.range(5), WriteStep("feed", batch_id))
        items.append(items.read().limit(30))

    for name in ("numbers", items.name):
        expected = collect_multiset(warehouse.read(name))
        assert (
            collect_multiset(
                compact_table(spark, warehouse.root, table=name, target_bytes=100_000)
            )
            == expected
        )
        version = warehouse.version(name)
        compact_table(spark, warehouse.root, table=name, target_bytes=100_000)
        assert (
            warehouse.version(name) == version
            and len(warehouse.read(name).inputFiles()) == 2
        )
    assert large_folder in warehouse.version("numbers").folders
    assert warehouse.has_taken("numbers", WriteStep("feed", 2)) and items.listed() == [
        "2024_08"
    ]


def test_compacted_table_is_sorted_and_up_to_date(
    spark, tmp_path, awkward, warehouse, stop_before
):
    table = access.ORDERS_BY_CUSTOMER
    data_dir = str(tmp_path / "in")
    for part in range(3):
        append_exports(data_dir, {ORDERS: awkward[ORDERS][part::3]})
        table.open(warehouse, data_dir)
    stop_before(table.name)
    with pytest.raises(SimulatedCrash):
        compact_table(spark, warehouse.root, table=table.name)
    (file,) = compact_table(spark, warehouse.root, table=table.name).inputFiles()
    reopened_df = table.open(warehouse, data_dir)
    expected = sorted(
        awkward[ORDERS], key=lambda row: (row[1], -row[2].timestamp(), row[0])
    )
    assert reopened_df.inputFiles() == [file] and collect_rows(reopened_df) == expected


def test_archive_compacts_batches_per_month_partition(
    spark, awkward, awkward_dir, warehouse
):
    job = cartwright.archive_staged_orders
    for _ in range(2):
        rows = collect_rows(job(spark, awkward_dir, store_dir=warehouse.root))
    assert Counter(row[:8] for row in rows) == Counter(awkward[STAGED_ORDER])
    batch_counts = Counter(
        partition for partition, _ in {(row[8], row[1]) for row in rows}
    )
    for *_, order_date, _, _, partition, files_before, files_after in rows:
        month = order_date and f"{order_date:%Y_%m}"
        assert partition == (
            month if month in ("2024_05", "2024_06", "2024_07") else "default"
        )
        assert files_before >= batch_counts[partition] and files_after == 1
