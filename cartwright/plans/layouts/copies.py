"""Jobs that write a read-optimized copy of a table and run a query against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
)

from cartwright.functions.dates import utc_month
from cartwright.functions.money import line_revenue, total
from cartwright.operators.joins import find_hot_keys
from cartwright.operators.ranking import number_rows
from cartwright.operators.sizing import file_count
from cartwright.parallel import run_concurrently
from cartwright.plans.layouts.access import (
    FEATURED_CATEGORY,
    LINES_BY_PRODUCT,
    ORDERS_BY_CUSTOMER,
    ORDERS_BY_DATE_CUSTOMER,
    category_products,
)
from cartwright.plans.reports.sales import revenue_per_order, sales_per_city
from cartwright.sources.buckets import read_bucketed, replace_bucketed
from cartwright.sources.readers import read_table
from cartwright.sources.schema import CUSTOMER, ORDER_ITEM, ORDERS, PAYMENT
from cartwright.sources.warehouse import Warehouse


def cluster_orders_by_date(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write orders to files with disjoint date ranges and return per-file statistics in order.

    Orders with the same timestamp share a file. ``files`` defaults to a count based on table size.
    """
    orders = read_table(spark, data_dir, ORDERS)
    partitioned_orders = orders.repartitionByRange(
        files or file_count(orders), "order_date"
    )
    warehouse = Warehouse(spark, store_dir)
    clustered_orders = warehouse.replace(
        "orders_in_date_ranges", partitioned_orders.sortWithinPartitions("order_date")
    )
    file_stats = clustered_orders.groupBy(col("_metadata.file_name")).agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        count("*").alias("row_count"),
        total("total_amount").alias("total_sales"),
    )
    file_no = col("position").cast("int").alias("file_no")
    return number_rows(file_stats, ["first_date"]).select(
        file_no, *file_stats.columns[1:]
    )


def cluster_orders_by_customer(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Cluster orders by customer, newest first, and return each customer's newest and oldest."""
    orders = ORDERS_BY_CUSTOMER.open(Warehouse(spark, store_dir), data_dir)
    # Invert the id so that the lower id ranks as newer when timestamps tie.
    recency = struct("order_date", bitwise_not("order_id"))
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        max_by("order_id", recency).alias("newest_order_id"),
        F.max("order_date").alias("newest_date"),
        min_by("order_id", recency).alias("oldest_order_id"),
        F.min("order_date").alias("oldest_date"),
    )


def covering_orders_by_date(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write a projection of orders sorted by date and aggregate sales by month and city."""
    orders = ORDERS_BY_DATE_CUSTOMER.open(Warehouse(spark, store_dir), data_dir)
    orders_with_month = orders.withColumn("order_month", utc_month("order_date"))
    return sales_per_city(
        orders_with_month, read_table(spark, data_dir, CUSTOMER), ["order_month"]
    )


def covering_lines_by_product(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write a projection of order lines sorted by product and aggregate sales per product."""
    lines = LINES_BY_PRODUCT.open(Warehouse(spark, store_dir), data_dir)
    return lines.groupBy("product_id").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        total(line_revenue()).alias("revenue"),
    )


def category_product_subset(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    category: str = FEATURED_CATEGORY,
) -> DataFrame:
    """Store one category's product ids and return that category's revenue per order."""
    product_ids = category_products(category).open(
        Warehouse(spark, store_dir), data_dir
    )
    return revenue_per_order(read_table(spark, data_dir, ORDER_ITEM), product_ids)


def colocate_orders_and_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket order and payment projections by order id and count payments by both statuses.

    The bucketed tables join without a shuffle. If a hot order id skews a payment bucket, that
    bucket is written by multiple tasks, and payments are read in even splits and pre-aggregated
    per order before being shuffled to their order's bucket.
    """
    warehouse = Warehouse(spark, store_dir)
    orders = read_table(spark, data_dir, ORDERS)
    payments = read_table(spark, data_dir, PAYMENT)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = buckets or min(file_count(payments), max_buckets)
    hot_keys = find_hot_keys(payments, ["order_id"])
    # Spark assigns buckets with the same hash, so a task without hot keys writes one file.
    partition_id = pmod(
        F.hash("order_id").cast("long") + hot_keys.salt("payment_id"), lit(buckets)
    )
    order_statuses = orders.select("order_id", "status").repartition(
        buckets, "order_id"
    )
    payment_statuses = payments.repartitionById(buckets, partition_id.cast("int"))[
        "payment_status", "order_id"
    ]

    def write_bucketed(table_name: str, df: DataFrame) -> None:
        replace_bucketed(
            warehouse, table_name, df, ["order_id"], buckets, sort_by=df.columns
        )

    run_concurrently(
        spark,
        lambda: write_bucketed("bucketed_orders", order_statuses),
        lambda: write_bucketed("bucketed_payments", payment_statuses),
    )
    read_payments = Warehouse.read if hot_keys else read_bucketed
    return (
        read_payments(warehouse, "bucketed_payments")
        .groupBy("order_id", "payment_status")
        .count()
        .join(read_bucketed(warehouse, "bucketed_orders"), "order_id")
        .groupBy("payment_status", "status")
        .agg(F.sum("count").alias("payment_count"), count("*").alias("order_count"))
    )
