"""Order counts, order histories and the denormalized order fact table.

When ``store_dir`` is set, counts and histories read the sorted access table in that directory,
which lets the scan skip data outside the requested range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    struct,
)

from cartwright.functions.dates import Period, utc_day, utc_year
from cartwright.functions.money import line_revenue, total_or_zero
from cartwright.operators.frames import union_all
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import top_per_group
from cartwright.plans.layouts.access import ORDERS_BY_CUSTOMER, ORDERS_BY_DATE
from cartwright.plans.reports.payments import payment_count_aggregates
from cartwright.sources.readers import read_table
from cartwright.sources.schema import CUSTOMER, ORDER_ITEM, ORDERS, PAYMENT, PRODUCT
from cartwright.sources.scratch import checkpoint
from cartwright.sources.warehouse import Warehouse


def count_orders(orders: DataFrame, period: Period) -> DataFrame:
    """Return a single-row ``count`` of the orders in a period, using predicate pushdown."""
    return orders.filter(period.holds_instant("order_date")).groupBy().count()


def newest_first() -> list[Column]:
    """Return the sort order for order histories: latest first, ties broken by lowest id."""
    return [desc("order_date"), asc("order_id")]


def get_latest_customer_orders(
    orders: DataFrame, customer_id: int, k: int
) -> DataFrame:
    """Return a customer's ``k`` most recent orders."""
    return (
        orders.filter(col("customer_id") == customer_id)
        .orderBy(newest_first())
        .limit(k)
    )


def orders_in_year(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    year: int = 2023,
) -> DataFrame:
    """Count the orders placed in a calendar year."""
    return count_orders(
        ORDERS_BY_DATE.rows(spark, data_dir, store_dir), Period.year(year)
    )


def orders_in_year_extract(
    spark: SparkSession, data_dir: str, *, year: int = 2023
) -> DataFrame:
    """Count a year's orders by extracting the year from each date, which prevents pushdown."""
    orders = read_table(spark, data_dir, ORDERS)
    return orders.filter(utc_year("order_date") == year).groupBy().count()


def orders_on_day(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    day: str = "2023-11-15",
) -> DataFrame:
    """Count the orders placed on a given day."""
    return count_orders(
        ORDERS_BY_DATE.rows(spark, data_dir, store_dir), Period.day(day)
    )


def orders_on_day_trunc(
    spark: SparkSession, data_dir: str, *, day: str = "2023-11-15"
) -> DataFrame:
    """Count a day's orders by truncating each timestamp to the day, which prevents pushdown."""
    orders = read_table(spark, data_dir, ORDERS)
    return (
        orders.filter(utc_day("order_date") == Period.day(day).start).groupBy().count()
    )


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order counts, sales and year-to-date counts, including days with no orders."""
    daily_totals = checkpoint(
        read_table(spark, data_dir, ORDERS)
        .groupBy(utc_day("order_date").alias("order_day"))
        .agg(
            count("*").alias("order_count"), F.sum("total_amount").alias("total_sales")
        )
    )
    date_spine = daily_totals.agg(
        sequence(F.min("order_day"), F.max("order_day")).alias("days")
    ).select(explode("days").alias("order_day"), lit(0).alias("order_count"))
    ytd_window = Window.partitionBy(F.year("order_day")).orderBy("order_day")
    return (
        union_all([daily_totals, date_spine])
        .groupBy("order_day")
        .agg(
            F.sum("order_count").alias("order_count"),
            total_or_zero(F.sum("total_sales")).alias("total_sales"),
        )
        .withColumn("year_to_date", F.sum("order_count").over(ytd_window))
    )


def latest_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    customer_id: int = 12345,
    k: int = 20,
) -> DataFrame:
    """List a customer's most recent orders."""
    return get_latest_customer_orders(
        ORDERS_BY_CUSTOMER.rows(spark, data_dir, store_dir), customer_id, k
    )


def latest_orders_all_customers(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """List the most recent orders for each customer, for use in a dashboard."""
    return top_per_group(
        read_table(spark, data_dir, ORDERS), ["customer_id"], newest_first(), k
    )


def order_facts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write one denormalized row per order with its city, line item and payment aggregates.

    Line items and payments are each pre-aggregated to one row per order, which avoids join
    fan-out and keeps very large orders from skewing the join.
    """
    cities = read_table(spark, data_dir, CUSTOMER).select("customer_id", "city")
    categories = read_table(spark, data_dir, PRODUCT).select("product_id", "category")
    line_items = read_table(spark, data_dir, ORDER_ITEM)
    line_summary = (
        join_dimension(line_items, categories, "product_id", "left", streamed=True)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("line_revenue"),
            count_distinct("category").alias("category_count"),
        )
    )
    last_status = max_by("payment_status", struct("payment_date", "payment_id"))
    payment_summary = (
        read_table(spark, data_dir, PAYMENT)
        .groupBy("order_id")
        .agg(*payment_count_aggregates(), last_status.alias("last_payment_status"))
    )
    facts = (
        join_dimension(
            read_table(spark, data_dir, ORDERS),
            cities,
            "customer_id",
            "left",
            streamed=True,
        )
        .select(*ORDERS.columns, "city")
        .join(line_summary, "order_id", "left")
        .join(payment_summary, "order_id", "left")
        .fillna(
            0,
            [
                "line_count",
                "units",
                "category_count",
                "payment_count",
                "approved_count",
            ],
        )
        .withColumn("line_revenue", total_or_zero("line_revenue"))
    )
    return Warehouse(spark, store_dir).replace("order_facts", facts)
