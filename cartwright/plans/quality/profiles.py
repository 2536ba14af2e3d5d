"""Table statistics for assessing skew and selectivity, and for choosing partition boundaries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from cartwright.functions.money import from_cents, to_cents
from cartwright.operators import statistics
from cartwright.operators.frames import union_all
from cartwright.sources.readers import read_table
from cartwright.sources.schema import (
    CUSTOMER,
    DATED,
    DATED_ORDER,
    ORDER_ITEM,
    ORDERS,
    PAYMENT,
    PRODUCT,
    STORE,
    Table,
)
from cartwright.sources.warehouse import Warehouse

# The columns that reports filter or join on.
_SELECTIVE_COLUMNS = {
    CUSTOMER: ["city"],
    PRODUCT: ["category"],
    ORDERS: ["customer_id", "status"],
    ORDER_ITEM: ["order_id", "product_id"],
    PAYMENT: ["payment_status"],
    DATED_ORDER: ["status"],
}


def profile_tables(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write exact counts and min/max values for every column of the stored and dated tables."""
    profile = statistics.exact_profile(
        _read_tables_by_export_name(spark, data_dir, STORE + DATED)
    )
    return Warehouse(spark, store_dir).replace("column_profile", profile)


def most_common_values(
    spark: SparkSession, data_dir: str, *, k: int = 100
) -> DataFrame:
    """List the most frequent values of the columns that reports filter and join on."""
    tables = {
        table.export_name: read_table(spark, data_dir, table).select(columns)
        for table, columns in _SELECTIVE_COLUMNS.items()
    }
    return statistics.most_frequent_values(tables, k)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every stored column, in one scan per table."""
    return statistics.estimated_distinct(
        _read_tables_by_export_name(spark, data_dir, STORE)
    )


def approx_histogram_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of the amounts, and of the order dates as epoch seconds."""
    bound = col("bound")
    histogram_specs = [
        (PRODUCT, "price", to_cents, from_cents(bound)),
        (ORDERS, "total_amount", to_cents, from_cents(bound)),
        (ORDER_ITEM, "unit_price", to_cents, from_cents(bound)),
        (ORDERS, "order_date", unix_seconds, bound),
    ]
    histograms = []
    for table, column, encode, output_bound in histogram_specs:
        df = read_table(spark, data_dir, table)
        histograms.append(
            statistics.histogram_bounds(df, encode(col(column))).select(
                lit(table.export_name).alias("table_name"),
                lit(column).alias("column_name"),
                "percent",
                output_bound.cast("decimal(18,2)").alias("bound"),
            )
        )
    return union_all(histograms)


def _read_tables_by_export_name(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> dict[str, DataFrame]:
    return {table.export_name: read_table(spark, data_dir, table) for table in tables}
