"""Sales and revenue by the customer's city or cohort.

Sales are the amounts charged on orders; revenue is what their lines add up to. The two need
not agree. Totals are taken per customer before customers are joined, so the busiest buyer
is one row in that join.

A report that is given a ``store_dir`` reads orders and lines from the access tables there.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from cartwright.functions.dates import (
    Period,
    calendar_months_between,
    utc_month,
    utc_year,
)
from cartwright.functions.money import line_revenue, total
from cartwright.operators.joins import (
    preaggregate_hot_keys,
    find_hot_keys,
    join_dimension,
    prune_to_id_bounds,
)
from cartwright.operators.ranking import top_per_group
from cartwright.operators.sizing import (
    materialize_unless_broadcastable,
    estimate_task_count,
)
from cartwright.operators.statistics import SKETCH_BITS
from cartwright.plans.layouts.access import (
    FEATURED_CATEGORY,
    LINES_BY_PRODUCT,
    ORDERS_BY_DATE_CUSTOMER,
    category_products,
)
from cartwright.sources.readers import read_table
from cartwright.sources.schema import CUSTOMER, ORDER_ITEM, ORDERS, PRODUCT


def sales_per_city(
    orders: DataFrame, customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """The ``order_count`` and ``total_sales`` of known customers per city and ``by``."""
    return (
        orders.groupBy("customer_id", *by)
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("sales"))
        .join(customers, "customer_id")
        .groupBy(*by, "city")
        .agg(F.sum("orders").alias("order_count"), total("sales").alias("total_sales"))
    )


def rank_city_sales(orders: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Every city's ``total_sales`` in one year, highest first."""
    sales = sales_per_city(
        orders.filter(Period.year(year).holds_instant("order_date")), customers
    )
    return sales.select("city", "total_sales").orderBy(desc("total_sales"), "city")


def revenue_per_order(lines: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Each order's ``line_count`` and ``revenue`` from the given products."""
    return (
        join_dimension(lines, product_ids, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), total(line_revenue()).alias("revenue"))
    )


def rank_city_revenue(
    per_order: DataFrame, orders: DataFrame, customers: DataFrame, year: int, k: int
) -> DataFrame:
    """The ``k`` cities whose orders of one year have the most of the given ``revenue``."""
    return (
        orders.filter(Period.year(year).holds_instant("order_date"))
        .join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(customers, "customer_id")
        .groupBy("city")
        .agg(total("revenue").alias("total_revenue"))
        .orderBy(desc("total_revenue"), "city")
        .limit(k)
    )


def sales_by_city(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    year: int = 2023,
) -> DataFrame:
    """Total one year's order amounts by the customer's city, highest first."""
    orders = ORDERS_BY_DATE_CUSTOMER.rows(spark, data_dir, store_dir)
    return rank_city_sales(orders, read_table(spark, data_dir, CUSTOMER), year)


def top_cities_by_category(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    category: str = FEATURED_CATEGORY,
    year: int = 2024,
    k: int = 5,
) -> DataFrame:
    """Find the cities with the highest line revenue in one product category and year."""
    orders = ORDERS_BY_DATE_CUSTOMER.rows(spark, data_dir, store_dir)
    in_year = orders.filter(Period.year(year).holds_instant("order_date"))
    lines = prune_to_id_bounds(
        LINES_BY_PRODUCT.rows(spark, data_dir, store_dir), in_year, "order_id"
    )
    chosen = materialize_unless_broadcastable(
        category_products(category).rows(spark, data_dir, store_dir)
    )
    per_order = revenue_per_order(lines, chosen)
    return rank_city_revenue(
        per_order, orders, read_table(spark, data_dir, CUSTOMER), year, k
    )


def top_cities_all_categories(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Find the cities with the highest line revenue for every product category and year."""
    lines, orders = _copartition_by_order(spark, data_dir, revenue=line_revenue())
    cities = (
        lines.join(orders, "order_id")
        .groupBy("category", "order_year", "city")
        .agg(total("revenue").alias("total_revenue"))
    )
    best = top_per_group(
        cities, ["category", "order_year"], [desc("total_revenue"), "city"], k
    )
    return best.select("category", "order_year", "position", "city", "total_revenue")


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total orders, units and revenue by year, city and category, with every subtotal.

    A dimension that is summed over is null. An order has one year and one city, so distinct
    orders add up along those two; only the category needs a separate count of whole orders.
    The cube thus expands the finished cells, never the lines.
    """
    lines, orders = _copartition_by_order(
        spark, data_dir, units=col("quantity"), revenue=line_revenue()
    )
    # Grouping sets would give the same rows, but make Spark forget how the lines are partitioned.
    per_order = (
        lines.withColumn("is_whole", explode(lit([False, True])))
        .withColumn("category", when(~col("is_whole"), col("category")))
        .groupBy("order_id", "category", "is_whole")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    dimensions = ["order_year", "city", "category"]
    sums = [F.sum("units").alias("units"), total("revenue").alias("revenue")]
    subtotals = [
        dimensions,
        ["order_year", "category"],
        ["city", "category"],
        ["category"],
    ]
    return (
        per_order.join(orders, "order_id")
        .groupBy(dimensions)
        .agg(count("*").alias("order_count"), *sums)
        .groupingSets(subtotals, *dimensions)
        .agg(F.sum("order_count").alias("order_count"), *sums)
    )


def approx_buyers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per city and year; totals, shown as null, merge the sketches."""
    buyers = hll_sketch_estimate(hll_union_agg("buyers"))
    return (
        read_table(spark, data_dir, ORDERS)
        .groupBy("customer_id", utc_year("order_date").alias("order_year"))
        .count()
        .join(read_table(spark, data_dir, CUSTOMER), "customer_id")
        .groupBy("city", "order_year")
        .agg(
            F.sum("count").alias("orders"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
        .cube("city", "order_year")
        .agg(F.sum("orders").alias("order_count"), buyers.alias("buyer_estimate"))
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each sign-up month's customers: how many order, and for how much, month by month."""
    customers = read_table(spark, data_dir, CUSTOMER).select(
        "customer_id", utc_month("created_at").alias("signup_month")
    )
    sizes = customers.groupBy("signup_month").agg(count("*").alias("cohort_size"))
    offset = calendar_months_between("signup_month", "order_month")
    return (
        read_table(spark, data_dir, ORDERS)
        .groupBy("customer_id", utc_month("order_date").alias("order_month"))
        .agg(F.sum("total_amount").alias("sales"))
        .join(customers, "customer_id")
        .groupBy("signup_month", offset.alias("month_offset"))
        .agg(count("*").alias("active_customers"), total("sales").alias("total_sales"))
        .join(sizes, "signup_month")
        .select(
            "signup_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            "total_sales",
        )
    )


def _copartition_by_order(
    spark: SparkSession, data_dir: str, **amounts: Column
) -> tuple[DataFrame, DataFrame]:
    """Lines with their category and amounts, and orders with year and city, partitioned alike.

    Totals per order and category are nearly as many as the lines, so they are best taken after the
    shuffle, in tasks whose number follows the tables. Only hot orders are summed before it.
    """
    table = read_table(spark, data_dir, ORDER_ITEM)
    key = ["order_id", "category"]
    lines = _with_category(table, data_dir).withColumns(amounts).select(*key, *amounts)
    if hot := find_hot_keys(table, ["order_id"]):
        lines = preaggregate_hot_keys(lines, hot.is_hot(), key)
    tasks = estimate_task_count(
        spark, table.count() + read_table(spark, data_dir, ORDERS).count()
    )
    orders = _orders_with_city(spark, data_dir).repartition(tasks, "order_id")
    return lines.repartition(tasks, "order_id"), orders.hint("merge")


def _with_category(lines: DataFrame, data_dir: str) -> DataFrame:
    categories = read_table(lines.sparkSession, data_dir, PRODUCT).select(
        "product_id", "category"
    )
    return join_dimension(lines, categories, "product_id", streamed=True)


def _orders_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, ORDERS).select(
        "order_id", "customer_id", utc_year("order_date").alias("order_year")
    )
    cities = read_table(spark, data_dir, CUSTOMER).select("customer_id", "city")
    return join_dimension(orders, cities, "customer_id", streamed=True)
