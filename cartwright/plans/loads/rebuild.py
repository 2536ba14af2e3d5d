"""Reload all five tables of a store, in full or as a referentially consistent sample."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartwright.functions.draws import RowRandomGenerator
from cartwright.operators.constraints import AuditResult, audit_table
from cartwright.operators.frames import literal_rows
from cartwright.operators.joins import join_dimension
from cartwright.operators.statistics import quick_profile
from cartwright.parallel import map_concurrently
from cartwright.sources.journal import reset_load_history
from cartwright.sources.readers import read_table
from cartwright.sources.schema import (
    CUSTOMER,
    ORDER_ITEM,
    ORDERS,
    PAYMENT,
    PRODUCT,
    STORE,
    Table,
)
from cartwright.sources.warehouse import Warehouse

STATISTICS_TABLE = "store_statistics"


def rebuild_store(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Truncate the five stored tables and reload each one whose input satisfies all constraints.

    One invalid row leaves its table empty, which orphans all rows of its child tables. Because a
    parent table is loaded entirely or not at all, the tables can be validated concurrently
    against the input, and the results combined afterwards.
    """
    warehouse = Warehouse(spark, store_dir)
    inputs = _read_input_tables(warehouse, data_dir)
    truncate_store(warehouse)

    audits = dict(
        zip(
            STORE,
            map_concurrently(
                spark, lambda table: audit_table(table, inputs.get), STORE
            ),
        )
    )
    for table in STORE:
        if any(audits[parent].bad_rows for parent in table.parents.values()):
            audits[table] = AuditResult(
                audits[table].row_count, bad_rows=audits[table].row_count
            )

    valid_tables = [table for table in STORE if not audits[table].bad_rows]
    drafts = map_concurrently(
        spark, lambda table: warehouse.draft(table.name, inputs[table]), valid_tables
    )
    for table, draft in zip(valid_tables, drafts):
        warehouse.publish(table.name, draft)

    profile = quick_profile({table.name: warehouse.read(table.name) for table in STORE})
    return describe_load(warehouse.replace(STATISTICS_TABLE, profile), audits)


def truncate_store(warehouse: Warehouse) -> None:
    """Truncate the five tables, child tables first, and reset their load history."""
    for table in reversed(STORE):
        warehouse.truncate(table.name, table.schema)
        reset_load_history(warehouse, table.name)


def describe_load(
    statistics: DataFrame, audits: Mapping[Table, AuditResult]
) -> DataFrame:
    """Return one row per table with its audit result, stored row count and key range."""
    audit_df = literal_rows(
        statistics.sparkSession,
        [(table.name, table.key[0], *audit) for table, audit in audits.items()],
        "table_name string, column_name string, input_rows long, bad_rows long",
    )
    return statistics.join(audit_df, ["table_name", "column_name"]).select(
        "table_name",
        "input_rows",
        "bad_rows",
        col("row_count").alias("stored_rows"),
        col("min_value").try_cast("long").alias("min_key"),
        col("max_value").try_cast("long").alias("max_key"),
    )


def sample_store(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a test store with a random sample of customers, their related rows, and all products.

    Returns the order, order item and payment counts of each customer in the sample.
    """
    warehouse = Warehouse(spark, store_dir)
    inputs = _read_input_tables(warehouse, data_dir)
    is_sampled = RowRandomGenerator(seed, "customer_id").uniform("sample") < fraction
    inputs[CUSTOMER] = inputs[CUSTOMER].filter(is_sampled)
    truncate_store(warehouse)

    def write_sample(table: Table) -> DataFrame:
        df = inputs[table]
        for column, parent in table.parents.items():
            if parent is not PRODUCT:
                df = join_dimension(
                    df, warehouse.read(parent.name).select(column), column, "left_semi"
                )
        return warehouse.replace(table.name, df.select(table.columns))

    def count_per_order(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("order_id").agg(count("*").alias(alias))

    customers, _ = map_concurrently(spark, write_sample, [CUSTOMER, PRODUCT])
    orders = write_sample(ORDERS)
    order_items, payments = map_concurrently(spark, write_sample, [ORDER_ITEM, PAYMENT])
    counts = (
        orders.join(count_per_order(order_items, "lines"), "order_id", "left")
        .join(count_per_order(payments, "payments"), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            F.sum("payments").alias("payment_count"),
        )
    )
    return customers.select("customer_id").join(counts, "customer_id", "left").fillna(0)


def _read_input_tables(warehouse: Warehouse, data_dir: str) -> dict[Table, DataFrame]:
    """Read the input tables. Call before truncating so that a wrong path causes no data loss."""
    if warehouse.is_at(data_dir):
        raise ValueError(
            "a store cannot be filled from itself, because it is emptied first"
        )
    return {table: read_table(warehouse.spark, data_dir, table) for table in STORE}
