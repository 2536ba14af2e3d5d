"""Test that shuffle tasks stay balanced when one hot key holds a third of all rows.

Automatic broadcast joins and adaptive query execution are disabled, so the plans must handle skew.
"""

from functools import partial

import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

import cartwright
from cartwright.plans.loads.generate import ShopGenerator
from cartwright.sources.schema import (
    CUSTOMER,
    FEEDS,
    ORDER_ITEM,
    ORDERS,
    PAYMENT,
    PRODUCT,
    SEARCH_REQUEST,
)
from tests.metrics import recorded_work

ORDER_COUNT = 30_000


@pytest.fixture(scope="module")
def hot_shop(spark, tmp_path_factory):
    def add_skew(df, **hot_keys):
        id_column = df.columns[0]
        for column, value in hot_keys.items():
            is_hot = pmod(xxhash64(id_column, lit(column)), lit(3)) == 0
            df = df.withColumn(column, when(is_hot, value).otherwise(col(column)))
        return df

    generator = ShopGenerator(spark)
    data_dir = tmp_path_factory.mktemp("hot")
    orders_df = generator.orders(ORDER_COUNT, 15_000)
    tables = {
        CUSTOMER: add_skew(generator.customers(15_000), email="none@shop.test"),
        PRODUCT: generator.products(20_000),
        ORDERS: add_skew(orders_df, customer_id=1),
        ORDER_ITEM: add_skew(
            generator.order_items(ORDER_COUNT, 20_000), order_id=1, product_id=1
        ),
        PAYMENT: add_skew(generator.payments(orders_df), order_id=1),
    }
    for staging_table, target_table in FEEDS.items():
        metadata_exprs = [
            f"{target_table.key[0]} AS row_id",
            "1 AS batch_no",
            "timestamp(0) AS received_at",
        ]
        tables[staging_table] = add_skew(
            tables[target_table].selectExpr(*metadata_exprs, "*"),
            **{target_table.key[0]: 1},
        )
    email_requests_df = tables[CUSTOMER].selectExpr(
        "customer_id", "timestamp(0)", "'customer_email'", "email"
    )
    needle_expr = "if(product_id % 2 = 0, name, substring(name, -5) || 'x')"
    product_requests_df = tables[PRODUCT].selectExpr(
        "-product_id", "timestamp(0)", "'product_name'", needle_expr
    )
    requests_df = email_requests_df.union(product_requests_df).toDF(
        *SEARCH_REQUEST.columns
    )
    tables[SEARCH_REQUEST] = requests_df.filter("request_id % 25 = 0")
    for table, df in tables.items():
        df.write.parquet(str(data_dir / f"{table.export_name}.parquet"))
    return str(data_dir)


@pytest.fixture
def share_of(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 12)

    def measure_max_task_share(build_df):
        with recorded_work(spark) as metrics:
            build_df().write.format("noop").mode("append").save()
        return metrics.largest_share()

    return measure_max_task_share


def test_naive_join_is_skewed_by_hot_key(spark, hot_shop, share_of):
    order_items_df = spark.read.parquet(f"{hot_shop}/shop_order_item.parquet")
    orders_df = spark.read.parquet(f"{hot_shop}/shop_order.parquet")
    assert share_of(lambda: order_items_df.join(orders_df, "order_id")) > 0.3


@pytest.mark.parametrize(
    "job",
    [
        cartwright.top_cities_all_categories,
        cartwright.order_facts,
        cartwright.latest_orders_all_customers,
        cartwright.covering_lines_by_product,
        cartwright.colocate_orders_and_payments,
        cartwright.load_with_quarantine,
        cartwright.link_customer_accounts,
        cartwright.products_bought_together,
        cartwright.recommend_products,
        pytest.param(
            partial(cartwright.rank_products_by_copurchase, iterations=2),
            id="page_rank",
        ),
        cartwright.upsert_orders,
        cartwright.batch_email_search,
        cartwright.batch_product_search,
        cartwright.fuzzy_product_search,
        cartwright.stream_current_orders,
        cartwright.stream_sales_by_city,
        cartwright.stream_order_payments,
    ],
)
def test_jobs_stay_balanced_on_skewed_data(spark, hot_shop, share_of, job):
    assert share_of(lambda: job(spark, hot_shop)) < 0.2
