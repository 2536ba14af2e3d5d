"""Reports on payment attempts and how they relate to their orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, when

from cartwright.functions.dates import micros_between, utc_month
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import exact_percentiles
from cartwright.plans.layouts.access import ORDERS_BY_ID, PAYMENTS_BY_STATUS
from cartwright.sources.readers import read_table
from cartwright.sources.schema import APPROVED, ORDERS, PAYMENT
from cartwright.sources.scratch import materialize


def is_approved() -> Column:
    """Return a predicate that matches approved payments."""
    return col("payment_status") == APPROVED


def payment_count_aggregates() -> list[Column]:
    """Return the ``payment_count`` and ``approved_count`` aggregate expressions."""
    return [
        count("*").alias("payment_count"),
        count_if(is_approved()).alias("approved_count"),
    ]


def count_by_order_status(
    orders: DataFrame, payments: DataFrame, payment_status: str
) -> DataFrame:
    """Count payments with ``payment_status`` per order status, sorted by count ``n`` descending."""
    payments_by_order = payments.filter(
        col("payment_status") == payment_status
    ).groupBy("order_id")
    return (
        payments_by_order.count()
        .join(orders, "order_id")
        .groupBy("status")
        .agg(F.sum("count").alias("n"))
        .orderBy(desc("n"), "status")
    )


def payments_by_order_status(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    payment_status: str = APPROVED,
) -> DataFrame:
    """Count payments with the given payment status, grouped by order status.

    When ``store_dir`` is set, orders and payments are read from its access tables.
    """
    orders = ORDERS_BY_ID.rows(spark, data_dir, store_dir)
    payments = PAYMENTS_BY_STATUS.rows(spark, data_dir, store_dir)
    return count_by_order_status(orders, payments, payment_status)


def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that were charged more than once, cancelled but charged, or processed unpaid."""
    payment_counts = (
        read_table(spark, data_dir, PAYMENT)
        .groupBy("order_id")
        .agg(*payment_count_aggregates())
    )
    approved_count = col("approved_count")
    status = col("status")
    finding = (
        when(approved_count >= 2, "charged_twice")
        .when((approved_count == 1) & (status == "CANCELLED"), "cancelled_but_charged")
        .when(
            (approved_count == 0) & status.isin("PAID", "SHIPPED", "COMPLETED"),
            "unpaid",
        )
    )
    count_columns = ["payment_count", "approved_count"]
    return (
        read_table(spark, data_dir, ORDERS)
        .join(payment_counts, "order_id", "left")
        .fillna(0, count_columns)
        .select(
            "order_id",
            finding.alias("finding"),
            "status",
            "total_amount",
            *count_columns,
        )
        .filter(isnotnull("finding"))
    )


def payment_approval_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate and exact approval delay percentiles per month and method."""
    group_columns = ["payment_month", "payment_method"]
    order_dates = read_table(spark, data_dir, ORDERS).select("order_id", "order_date")
    delay = when(is_approved(), micros_between("order_date", "payment_date"))
    delay_counts = materialize(
        join_dimension(read_table(spark, data_dir, PAYMENT), order_dates, "order_id")
        .withColumns({"payment_month": utc_month("payment_date"), "delay": delay})
        .groupBy(*group_columns, "delay")
        .count()
    )
    percentiles = {"median_delay_micros": 50, "p95_delay_micros": 95}
    approved_count = when(isnotnull("delay"), col("count")).otherwise(0)
    return (
        delay_counts.groupBy(group_columns)
        .agg(
            F.sum("count").alias("payment_count"),
            F.sum(approved_count).alias("approved_count"),
        )
        .withColumn("approval_rate", col("approved_count") / col("payment_count"))
        .join(
            exact_percentiles(delay_counts, group_columns, "delay", percentiles),
            group_columns,
            "left",
        )
    )
