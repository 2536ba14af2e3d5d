"""Checks for cross-table invariants that reports rely on but that no constraint enforces."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from cartwright.functions.dates import micros_between
from cartwright.functions.money import TOTAL_TYPE, line_revenue, total_or_zero
from cartwright.operators.frames import union_with_source
from cartwright.operators.joins import join_dimension
from cartwright.sources.readers import read_table
from cartwright.sources.schema import (
    CUSTOMER,
    DATED,
    DATED_ORDER,
    ORDER_ITEM,
    ORDERS,
    PAYMENT,
    PAYMENT_WINDOW_MICROS,
)


def check_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that could make month-partitioned queries return incorrect results.

    These are orders that are missing, stored under multiple dates, or have lines with a different
    date. Orders and lines are unioned and counted per ID and date to avoid a join.
    """
    orders_and_lines = union_with_source(
        {table.name: read_table(spark, data_dir, table) for table in DATED}
    )
    is_order = col("table_name") == DATED_ORDER.name
    unmatched_lines = when(col("orders") == 0, col("lines")).otherwise(0)
    return (
        orders_and_lines.filter(isnotnull("order_id"))
        .groupBy("order_id", "order_date")
        .agg(count_if(is_order).alias("orders"), count_if(~is_order).alias("lines"))
        .groupBy("order_id")
        .agg(
            F.sum("orders").alias("order_dates"),
            F.sum("lines").alias("line_count"),
            F.sum(unmatched_lines).alias("stray_lines"),
        )
        .filter((col("order_dates") != 1) | (col("stray_lines") > 0))
    )


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed before customer signup, and payments outside the payment window."""
    orders = read_table(spark, data_dir, ORDERS).select(
        "order_id", "customer_id", "order_date"
    )
    signups = read_table(spark, data_dir, CUSTOMER).select("customer_id", "created_at")
    payments = read_table(spark, data_dir, PAYMENT).select(
        "payment_id", "order_id", "payment_date"
    )
    since_signup = micros_between("created_at", "order_date")
    since_order = micros_between("order_date", "payment_date")

    order_findings = _select_findings(
        join_dimension(orders, signups, "customer_id"),
        when(since_signup < 0, "order_before_signup"),
        "order_id",
        since_signup,
    )
    early_payment_label = when(since_order < 0, "payment_before_order")
    payment_findings = _select_findings(
        join_dimension(payments, orders.drop("customer_id"), "order_id"),
        early_payment_label.when(since_order > PAYMENT_WINDOW_MICROS, "payment_late"),
        "payment_id",
        since_order,
    )
    return order_findings.unionByName(payment_findings)


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose total differs from the sum of their lines, or that have no lines."""
    line_totals = (
        read_table(spark, data_dir, ORDER_ITEM)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"), F.sum(line_revenue()).alias("line_revenue")
        )
    )
    difference = col("total_amount") - zeroifnull("line_revenue")
    return (
        read_table(spark, data_dir, ORDERS)
        .join(line_totals, "order_id", "left")
        .filter((difference != 0) | isnull("line_count"))
        .select(
            "order_id",
            "total_amount",
            zeroifnull("line_count").alias("line_count"),
            total_or_zero("line_revenue").alias("line_revenue"),
            difference.cast(TOTAL_TYPE).alias("difference"),
        )
    )


def _select_findings(
    df: DataFrame, finding: Column, id_column: str, gap: Column
) -> DataFrame:
    return df.filter(finding.isNotNull()).select(
        finding.alias("finding"),
        col(id_column).alias("record_id"),
        gap.alias("gap_micros"),
    )
