"""Line item revenue by order status, computed from the dated tables.

Neither table is unique on ``order_id``, so the join is many-to-many and every matching pair counts.
Both sides are pre-aggregated and their totals multiplied to avoid the join fan-out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    trunc,
    when,
)

from cartwright.functions.dates import Period
from cartwright.functions.money import line_revenue, total_or_zero, total
from cartwright.operators.joins import prefilter_by_keys, prune_to_id_bounds
from cartwright.operators.sizing import materialize_unless_broadcastable
from cartwright.parallel import map_concurrently
from cartwright.sources.months import MonthTable
from cartwright.sources.readers import read_table
from cartwright.sources.schema import DATED, DATED_ORDER, DATED_ORDER_ITEM
from cartwright.sources.warehouse import Warehouse


def revenue_by_status(
    spark: SparkSession, data_dir: str, *, month: str = "2024-06"
) -> DataFrame:
    """Sum line item revenue by status for a month's orders, regardless of line item dates."""
    orders = read_table(spark, data_dir, DATED_ORDER)
    month_orders = orders.filter(Period.month(month).holds_date("order_date"))
    line_items = prune_to_id_bounds(
        read_table(spark, data_dir, DATED_ORDER_ITEM), month_orders, "order_id"
    )
    return _rank_statuses_by_revenue(
        month_orders,
        prefilter_by_keys(
            line_items,
            materialize_unless_broadcastable(month_orders[["order_id"]]),
            ["order_id"],
        ),
    )


def revenue_by_status_partitioned(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    month: str = "2024-06"
) -> DataFrame:
    """Sum a month's line item revenue by status, reading only that partition of each table.

    Line items dated outside their order's month are excluded; ``compare_revenue_forms`` reports
    the difference. The tables are built from ``data_dir`` if they do not exist in ``store_dir``.
    """
    warehouse = Warehouse(spark, store_dir)
    period = Period.month(month)
    partitioned_tables = map_concurrently(
        spark, lambda table: MonthTable.open(warehouse, table, data_dir), DATED
    )
    orders, line_items = (table.read_period(period) for table in partitioned_tables)
    return _rank_statuses_by_revenue(orders, line_items)


def compare_revenue_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line items and revenue that the partitioned query misses, per month and status."""
    month = trunc("order_date", "month")
    order_counts = (
        read_table(spark, data_dir, DATED_ORDER)
        .groupBy("order_id", month.alias("order_month"), "status")
        .agg(count("*").alias("copies"))
    )
    line_summary = (
        read_table(spark, data_dir, DATED_ORDER_ITEM)
        .groupBy("order_id", month.alias("line_month"))
        .agg(count("*").alias("lines"), F.sum(line_revenue()).alias("earned"))
    )
    pair_count = col("copies") * col("lines")
    revenue = col("copies") * col("earned")
    is_month_mismatch = ~col("line_month").eqNullSafe(col("order_month"))
    return (
        order_counts.join(line_summary, "order_id")
        .groupBy("order_month", "status")
        .agg(
            F.sum(pair_count).alias("line_count"),
            total_or_zero(F.sum(revenue)).alias("revenue"),
            F.sum(when(is_month_mismatch, pair_count).otherwise(0)).alias(
                "missed_lines"
            ),
            total_or_zero(F.sum(when(is_month_mismatch, revenue))).alias(
                "missed_revenue"
            ),
        )
    )


def _rank_statuses_by_revenue(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    order_revenue = line_items.groupBy("order_id").agg(
        F.sum(line_revenue()).alias("earned")
    )
    return (
        orders.groupBy("order_id", "status")
        .agg(count("*").alias("copies"))
        .join(order_revenue, "order_id")
        .groupBy("status")
        .agg(total(col("copies") * col("earned")).alias("revenue"))
        .orderBy(desc_nulls_first("revenue"), asc_nulls_last("status"))
    )
