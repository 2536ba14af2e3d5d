"""Incrementally refresh a materialized summary from new and updated orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, zeroifnull

from cartwright.functions.dates import utc_year
from cartwright.functions.money import TOTAL_TYPE, total_or_zero
from cartwright.operators.changes import compute_signed_deltas
from cartwright.operators.constraints import with_violation
from cartwright.operators.frames import union_all
from cartwright.plans.loads.target import LoadTarget
from cartwright.plans.reports.sales import sales_per_city
from cartwright.sources.journal import Journal, reset_load_history
from cartwright.sources.readers import input_fingerprint
from cartwright.sources.schema import ARRIVAL, CUSTOMER, ORDERS, STAGED_ORDER
from cartwright.sources.scratch import materialize

CITY_SALES_TABLE = "city_sales"

_GROUP_KEYS = ["order_year", "city"]


def refresh_city_sales(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored sales per year and city from the staged orders.

    The summary is initialized from the orders and customers in ``data_dir``, and rebuilt if they
    change. Each order changed by the feed adds its new version and retracts the previous one,
    so the orders table is scanned for the changed keys but not re-aggregated.
    """
    target = LoadTarget(spark, data_dir, store_dir)
    warehouse = target.warehouse
    orders = target.source(ORDERS)
    customers = target.source(CUSTOMER)
    journal = Journal(warehouse, CITY_SALES_TABLE, "refresh")
    staged_df = with_violation(target.source(STAGED_ORDER), ORDERS, target.source)
    valid_df = staged_df.filter(isnull("fault")).select(*ARRIVAL, *ORDERS.columns)
    # Stored orders have a null arrival time, so they sort as older than every staged version.
    existing_df = union_all([valid_df.limit(0), orders])

    source_properties = {
        "made_from": input_fingerprint(spark, data_dir, [ORDERS, CUSTOMER])
    }
    if warehouse.version(CITY_SALES_TABLE).properties != source_properties:
        reset_load_history(warehouse, CITY_SALES_TABLE)
    if journal.is_blank():
        baseline_df = sales_per_city(_with_year(orders), customers, ["order_year"])
        baseline_columns = {
            "first_count": col("order_count"),
            "first_sales": col("total_sales"),
        }
        warehouse.replace(
            CITY_SALES_TABLE,
            baseline_df.withColumns(baseline_columns),
            properties=source_properties,
        )
        journal.record(
            compute_signed_deltas(existing_df, valid_df, ORDERS.key, ARRIVAL)
        )
    else:
        existing_df = union_all([existing_df, journal.rows().filter(col("sign") == 1)])
        deltas = materialize(
            compute_signed_deltas(existing_df, valid_df, ORDERS.key, ARRIVAL)
        )
        if not deltas.isEmpty():
            journal.record(deltas)

    updated_df = _apply_deltas(
        warehouse.read(CITY_SALES_TABLE), journal.owed_to(CITY_SALES_TABLE), customers
    )
    sales_change = (col("total_sales") - col("first_sales")).cast(TOTAL_TYPE)
    return warehouse.replace(
        CITY_SALES_TABLE, updated_df, journal.step, source_properties
    ).select(
        *_GROUP_KEYS, "order_count", "total_sales", sales_change.alias("sales_change")
    )


def _with_year(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_year", utc_year("order_date"))


def _apply_deltas(
    summary: DataFrame, deltas: DataFrame, customers: DataFrame
) -> DataFrame:
    aggregated_deltas = (
        _with_year(deltas)
        .groupBy("customer_id", "order_year")
        .agg(
            F.sum("sign").alias("order_count"),
            F.sum(col("sign") * col("total_amount")).alias("total_sales"),
        )
        .join(customers.select("customer_id", "city"), "customer_id")
    )
    return (
        union_all([summary, aggregated_deltas])
        .groupBy(_GROUP_KEYS)
        .agg(
            F.sum("order_count").alias("order_count"),
            total_or_zero(F.sum("total_sales")).alias("total_sales"),
            zeroifnull(F.sum("first_count")).alias("first_count"),
            total_or_zero(F.sum("first_sales")).alias("first_sales"),
        )
        .filter(col("order_count") + col("first_count") > 0)
    )
