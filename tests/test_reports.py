from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

import cartwright
from cartwright.plans.loads.generate import ShopGenerator
from cartwright.sources.schema import CUSTOMER, ORDER_ITEM, ORDERS, PRODUCT
from cartwright.sources.warehouse import Warehouse
from tests.metrics import recorded_work
from tests.support import (
    write_exports,
    get_query_plan,
    read_exports,
    collect_rows,
    utc,
)

ONE = Decimal("1.00")


def test_year_and_day_ranges_are_half_open_in_both_query_variants(spark, tmp_path):
    boundaries = [
        "2021-12-31T23:59:59.999999",
        "2022-01-01",
        "2022-12-31T23:59:59.999999",
        "2023-01-01",
    ]
    orders = [
        (n, 1, utc(boundary), "CANCELLED", ONE) for n, boundary in enumerate(boundaries)
    ]
    data_dir = write_exports(tmp_path, {ORDERS: orders})
    for job in (cartwright.orders_in_year, cartwright.orders_in_year_extract):
        assert collect_rows(job(spark, data_dir, year=2022)) == [(2,)]
    for job in (cartwright.orders_on_day, cartwright.orders_on_day_trunc):
        assert collect_rows(job(spark, data_dir, day="2022-12-31")) == [(1,)]


def test_products_with_same_name_are_grouped_by_name_or_id(spark, tmp_path):
    products = [(1, "Lamp", "Hogar", ONE), (2, "Lamp", "Hogar", ONE)]
    items = [(1, 1, 1, 3, ONE), (2, 1, 2, 4, ONE), (3, 1, 9, 99, ONE)]
    data_dir = write_exports(tmp_path, {PRODUCT: products, ORDER_ITEM: items})
    assert collect_rows(cartwright.top_product_names(spark, data_dir)) == [("Lamp", 7)]
    assert collect_rows(cartwright.top_products(spark, data_dir, k=2)) == [
        ("Lamp", 4),
        ("Lamp", 3),
    ]


@pytest.mark.parametrize(
    "job, pushed",
    [
        (cartwright.orders_in_year, "GreaterThanOrEqual(order_date"),
        (cartwright.orders_on_day, "LessThan(order_date"),
        (cartwright.sales_by_city, "LessThan(order_date"),
        (cartwright.top_cities_by_category, "EqualTo(category"),
        (cartwright.top_products_in_month, "LessThan(order_date"),
        (cartwright.latest_orders, "EqualTo(customer_id"),
        (cartwright.payments_by_order_status, "EqualTo(payment_status"),
        (cartwright.customers_by_email, "StringContains(email"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, configure, job, pushed):
    configure("spark.sql.maxMetadataStringLength", 1000)
    assert pushed in get_query_plan(job(spark, sample_dir))


@pytest.fixture(scope="module")
def growing_shops(spark, tmp_path_factory):
    """Return two dataset directories, the second with six times as many orders.

    Both are skewed: a single order has 10% of the order items.
    """
    generator, data_dirs = ShopGenerator(spark), []
    skewed_order_id = expr("if(order_item_id % 10 = 0, 1, order_id)")
    for num_orders in (20_000, 120_000):
        data_dirs.append(data_dir := str(tmp_path_factory.mktemp("growing")))
        tables = {
            CUSTOMER: generator.customers(500),
            PRODUCT: generator.products(500),
            ORDERS: generator.orders(num_orders, 500),
            ORDER_ITEM: generator.order_items(num_orders, 500).withColumn(
                "order_id", skewed_order_id
            ),
        }
        for table, df in tables.items():
            df.coalesce(1).write.parquet(f"{data_dir}/{table.export_name}.parquet")
    return data_dirs


@pytest.mark.parametrize(
    "job", [cartwright.revenue_cube, cartwright.top_cities_all_categories]
)
def test_task_memory_does_not_grow_with_order_count(
    spark, growing_shops, configure, job
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    peaks = []
    for data_dir in growing_shops:
        with recorded_work(spark) as metrics:
            assert job(spark, data_dir).collect()
        peaks.append(metrics.peak_task_memory)
    assert peaks[1] < 1.5 * peaks[0]


@pytest.mark.parametrize(
    "job", [cartwright.revenue_cube, cartwright.top_cities_all_categories]
)
def test_task_memory_does_not_grow_with_broadcast_joins_disabled(
    spark, growing_shops, configure, job
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 1)
    # With Spark's default of 0, AQE never converts a sort-merge join to a shuffled hash join.
    configure("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", 0)
    peaks = []
    for data_dir in growing_shops:
        with recorded_work(spark) as metrics:
            assert job(spark, data_dir).collect()
        peaks.append(metrics.peak_task_heap)
    assert peaks[1] < 1.5 * peaks[0]


@pytest.mark.parametrize(
    "job",
    [
        cartwright.order_facts,
        cartwright.revenue_cube,
        cartwright.top_cities_all_categories,
    ],
)
def test_category_and_city_lookups_use_shuffled_hash_join(
    spark, awkward_dir, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(Warehouse, "replace", lambda self, name, df: df)
    plan = get_query_plan(job(spark, awkward_dir))
    assert "ShuffledHashJoin [product_id" in plan
    assert "ShuffledHashJoin [customer_id" in plan


def test_revenue_cube_counts_skewed_order_once_with_all_its_items(spark, growing_shops):
    items_df = spark.read.parquet(
        f"{growing_shops[0]}/{ORDER_ITEM.export_name}.parquet"
    )
    agg_exprs = [
        "count(DISTINCT order_id)",
        "sum(quantity)",
        "sum(quantity * unit_price)",
    ]
    (expected,) = collect_rows(items_df.selectExpr(*agg_exprs))
    cube = collect_rows(cartwright.revenue_cube(spark, growing_shops[0]))
    assert (None, None, None, *expected) in cube


def test_top_cities_preserve_total_revenue_with_skewed_order(spark, growing_shops):
    items_df = spark.read.parquet(
        f"{growing_shops[0]}/{ORDER_ITEM.export_name}.parquet"
    )
    cities_df = cartwright.top_cities_all_categories(spark, growing_shops[0], k=500)
    expected = collect_rows(items_df.selectExpr("sum(quantity * unit_price)"))
    assert collect_rows(cities_df.selectExpr("sum(total_revenue)")) == expected


def test_approx_buyers_deduplicates_buyers_in_totals(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    tables = read_exports(data_dir, CUSTOMER, ORDERS)
    city_by_customer = {row[0]: row[3] for row in tables[CUSTOMER]}
    buyers = defaultdict(list)
    for _, customer_id, order_date, *_ in tables[ORDERS]:
        for city in (
            (city_by_customer[customer_id], None)
            if customer_id in city_by_customer
            else ()
        ):
            for year in (order_date.year, None):
                buyers[city, year].append(customer_id)
    result = collect_rows(cartwright.approx_buyers_by_city(spark, data_dir))
    assert len(result) == len(buyers)
    for city, year, order_count, estimate in result:
        exact = len(set(buyers[city, year]))
        assert order_count == len(buyers[city, year])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)
