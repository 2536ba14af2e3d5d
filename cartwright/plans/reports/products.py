"""Best-seller reports. Units are pre-aggregated per product to avoid join skew from hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    isnotnull,
    lag,
    trunc,
    when,
)

from cartwright.functions.dates import Period
from cartwright.operators.ranking import top_per_group
from cartwright.sources.months import MonthTable
from cartwright.sources.readers import read_table
from cartwright.sources.schema import DATED_ORDER_ITEM, ORDER_ITEM, PRODUCT
from cartwright.sources.warehouse import Warehouse


def units_per_product(line_items: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Sum ``units`` per product and ``group_columns``; null if every quantity is null."""
    return line_items.groupBy(*group_columns, "product_id").agg(
        F.sum("quantity").alias("units")
    )


def best_seller_sort_order() -> list[Column]:
    """Return the best-seller sort order. Nulls compare above all numbers, as in PostgreSQL."""
    return [desc_nulls_first("units"), asc_nulls_last("product_id")]


def top_product_names(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find the top product names by units sold, combining products that share a name."""
    units_by_name = (
        _units_sold(spark, data_dir)
        .groupBy("name")
        .agg(F.sum("units").alias("total_sold"))
    )
    return units_by_name.orderBy(desc("total_sold"), "name").limit(k)


def top_products(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find the top products by units sold, ranking products that share a name separately."""
    units_by_product = _units_sold(spark, data_dir).select(
        "name", col("units").alias("total_sold")
    )
    return units_by_product.orderBy(desc("total_sold"), "name").limit(k)


def top_products_in_month(
    spark: SparkSession, data_dir: str, *, month: str = "2024-06", k: int = 10
) -> DataFrame:
    """Find a month's top products by units sold, using the dated line items."""
    line_items = read_table(spark, data_dir, DATED_ORDER_ITEM)
    month_items = line_items.filter(Period.month(month).holds_date("order_date"))
    return units_per_product(month_items).orderBy(best_seller_sort_order()).limit(k)


def top_products_in_month_partitioned(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    month: str = "2024-06",
    k: int = 10,
) -> DataFrame:
    """Find a month's best sellers, reading only that month's line item partition.

    The partitioned table is built from ``data_dir`` if it does not yet exist in ``store_dir``.
    """
    partitioned_table = MonthTable.open(
        Warehouse(spark, store_dir), DATED_ORDER_ITEM, data_dir
    )
    month_items = partitioned_table.read_period(Period.month(month))
    return units_per_product(month_items).orderBy(best_seller_sort_order()).limit(k)


def top_products_each_month(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Find each month's best sellers, along with their units sold in the previous month."""
    line_items = read_table(spark, data_dir, DATED_ORDER_ITEM).filter(
        isnotnull("order_date")
    )
    product_window = Window.partitionBy("product_id").orderBy("order_month")
    is_consecutive = lag("order_month").over(product_window) == add_months(
        "order_month", -1
    )
    monthly_units = units_per_product(
        line_items, trunc("order_date", "month").alias("order_month")
    )
    monthly_units = monthly_units.withColumn(
        "previous_units", when(is_consecutive, lag("units").over(product_window))
    )
    best_sellers = top_per_group(
        monthly_units, ["order_month"], best_seller_sort_order(), k
    )
    return best_sellers.select(
        "order_month", "position", "product_id", "units", "previous_units"
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Find the best sellers in each category, counting only positive quantities.

    Despite the name, the result is exact. A per-category sketch would require joining every
    line item to its category, whereas exact sums shuffle only partial aggregates per product.
    """
    line_items = read_table(spark, data_dir, ORDER_ITEM).filter(col("quantity") > 0)
    units_by_product = units_per_product(line_items).join(
        read_table(spark, data_dir, PRODUCT), "product_id"
    )
    best_sellers = top_per_group(
        units_by_product, ["category"], best_seller_sort_order(), k
    )
    return best_sellers.select(
        "category", "position", "product_id", col("units").alias("units_estimate")
    )


def _units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    units = units_per_product(read_table(spark, data_dir, ORDER_ITEM))
    return units.join(read_table(spark, data_dir, PRODUCT), "product_id")
