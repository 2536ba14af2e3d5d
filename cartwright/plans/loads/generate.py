"""Generate deterministic synthetic shop data at any scale.

Every value is derived from a hash of the seed and the row id, so generation needs no shuffle and
produces the same rows regardless of partitioning. An unspecified table size defaults to the row
count of that table in ``data_dir``.
"""

import math
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, timestamp_micros, unix_micros

from cartwright.functions.dates import as_utc
from cartwright.functions.draws import RowRandomGenerator
from cartwright.operators.constraints import AuditResult, ConstraintError, audit_table
from cartwright.operators.frames import union_with_source
from cartwright.operators.idsets import id_count, pack_bitmaps
from cartwright.operators.ranking import nth_smallest
from cartwright.operators.statistics import quick_profile
from cartwright.parallel import map_concurrently, run_concurrently
from cartwright.plans.loads.rebuild import (
    STATISTICS_TABLE,
    describe_load,
    truncate_store,
)
from cartwright.sources.readers import read_table
from cartwright.sources.schema import (
    CUSTOMER,
    ORDER_ITEM,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT,
    PAYMENT_WINDOW_MICROS,
    PRODUCT,
    STORE,
    Table,
)
from cartwright.sources.warehouse import Warehouse

# Categorical values for generated data. The first and last of each list are sampled half as often.
CITIES = (
    "Medellín",
    "Bogotá",
    "Cali",
    "Barranquilla",
    "Bucaramanga",
    "Cartagena",
    "Manizales",
    "Pereira",
    "Santa Marta",
    "Ibagué",
)
CATEGORIES = (
    "Electrónica",
    "Hogar",
    "Deportes",
    "Libros",
    "Moda",
    "Juguetes",
    "Salud",
    "Alimentos",
    "Automotor",
    "Ferretería",
)
PAYMENT_METHODS = ("CARD", "PSE", "CASH_ON_DELIVERY", "TRANSFER", "WALLET")
PAYMENT_STATUSES = ("APPROVED", "REJECTED", "PENDING")

SEED = 42
LOAD_TIME = "2026-01-01T00:00:00Z"
LINES_PER_ORDER = 4

_ROWS_PER_TASK = 5_000_000
_MIN_ROWS_PER_TASK = 100_000
_GENERATED_LABELS = {
    CUSTOMER: {"city": CITIES},
    PRODUCT: {"category": CATEGORIES},
    PAYMENT: {"payment_method": PAYMENT_METHODS, "payment_status": PAYMENT_STATUSES},
}


@dataclass(frozen=True)
class ShopGenerator:
    """Generator for synthetic shop tables. Ids start at 1 and date ranges end at ``load_time``."""

    spark: SparkSession
    seed: int = SEED
    load_time: str = LOAD_TIME

    def customers(self, count: int) -> DataFrame:
        rng = RowRandomGenerator(self.seed, "customer_id")
        id_string = col("customer_id").cast("string")
        return self._ids("customer_id", count).select(
            "customer_id",
            concat(lit("Customer "), id_string).alias("name"),
            concat(lit("customer"), id_string, lit("@example.com")).alias("email"),
            rng.label("city", CITIES).alias("city"),
            rng.instant("created_at", *self._last_years(8)).alias("created_at"),
        )

    def products(self, count: int) -> DataFrame:
        rng = RowRandomGenerator(self.seed, "product_id")
        return self._ids("product_id", count).select(
            "product_id",
            concat(lit("Product "), col("product_id").cast("string")).alias("name"),
            rng.label("category", CATEGORIES).alias("category"),
            rng.amount("price", 10, 1000).alias("price"),
        )

    def orders(self, count: int, customers: int) -> DataFrame:
        if count and customers < 1:
            raise ValueError("orders need at least one customer")
        rng = RowRandomGenerator(self.seed, "order_id")
        return self._ids("order_id", count).select(
            "order_id",
            rng.integer("customer_id", 1, customers).alias("customer_id"),
            rng.instant("order_date", *self._last_years(5)).alias("order_date"),
            rng.label("status", ORDER_STATUSES).alias("status"),
            rng.amount("total_amount", 10, 810).alias("total_amount"),
        )

    def order_items(self, orders: int, products: int) -> DataFrame:
        if orders and products < 1:
            raise ValueError("order lines need at least one product")
        rng = RowRandomGenerator(self.seed, "order_item_id")
        return self._ids("order_item_id", orders * LINES_PER_ORDER).select(
            "order_item_id",
            expr(
                f"(order_item_id + {LINES_PER_ORDER - 1}) div {LINES_PER_ORDER} AS order_id"
            ),
            rng.integer("product_id", 1, products).alias("product_id"),
            rng.integer("quantity", 1, 5).cast("int").alias("quantity"),
            rng.amount("unit_price", 5, 405).alias("unit_price"),
        )

    def payments(self, orders: DataFrame) -> DataFrame:
        """Generate one payment per order, dated up to three hours after the order."""
        rng = RowRandomGenerator(self.seed, "order_id")
        paid_at = unix_micros("order_date") + rng.integer(
            "delay", 0, PAYMENT_WINDOW_MICROS
        )
        return orders.select(
            col("order_id").alias("payment_id"),
            "order_id",
            timestamp_micros(paid_at).alias("payment_date"),
            rng.label("payment_method", PAYMENT_METHODS).alias("payment_method"),
            rng.label("payment_status", PAYMENT_STATUSES).alias("payment_status"),
        )

    def _ids(self, name: str, count: int) -> DataFrame:
        if count < 0:
            raise ValueError(f"cannot generate {count} rows")
        parallelism = self.spark.sparkContext.defaultParallelism
        min_partitions = min(parallelism, math.ceil(count / _MIN_ROWS_PER_TASK))
        num_partitions = max(1, min_partitions, math.ceil(count / _ROWS_PER_TASK))
        return self.spark.range(1, count + 1, numPartitions=num_partitions).toDF(name)

    def _last_years(self, years: int) -> tuple[datetime, datetime]:
        end = as_utc(self.load_time)
        day = 28 if (end.month, end.day) == (2, 29) else end.day
        return end.replace(year=end.year - years, day=day), end


def generate_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    customers: int | None = None,
    seed: int = SEED,
    load_time: str = LOAD_TIME,
) -> DataFrame:
    """Generate customers who signed up in the eight years before the load time."""
    count = _resolve_row_count(spark, data_dir, CUSTOMER, customers)
    return ShopGenerator(spark, seed, load_time).customers(count)


def generate_products(
    spark: SparkSession, data_dir: str, *, products: int | None = None, seed: int = SEED
) -> DataFrame:
    """Generate products in ten categories, priced from 10 to 1,000."""
    return ShopGenerator(spark, seed).products(
        _resolve_row_count(spark, data_dir, PRODUCT, products)
    )


def generate_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    orders: int | None = None,
    customers: int | None = None,
    seed: int = SEED,
    load_time: str = LOAD_TIME,
) -> DataFrame:
    """Generate orders for synthetic customers, dated in the five years before the load time."""
    return ShopGenerator(spark, seed, load_time).orders(
        _resolve_row_count(spark, data_dir, ORDERS, orders),
        _resolve_row_count(spark, data_dir, CUSTOMER, customers),
    )


def generate_order_items(
    spark: SparkSession,
    data_dir: str,
    *,
    orders: int | None = None,
    products: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate four items per synthetic order, each referencing a synthetic product."""
    return ShopGenerator(spark, seed).order_items(
        _resolve_row_count(spark, data_dir, ORDERS, orders),
        _resolve_row_count(spark, data_dir, PRODUCT, products),
    )


def generate_payments(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Generate one payment per order for the first 80% of stored orders, ordered by id."""
    orders = read_table(spark, data_dir, ORDERS)
    if paid_count := _paid_order_count(orders.count()):
        paid_orders = orders.filter(
            col("order_id") <= nth_smallest(orders, "order_id", paid_count)
        )
    else:
        paid_orders = orders.limit(0)
    return ShopGenerator(spark, seed).payments(paid_orders)


def generate_store(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    customers: int | None = None,
    products: int | None = None,
    orders: int | None = None,
    seed: int = SEED,
    load_time: str = LOAD_TIME,
) -> DataFrame:
    """Generate all five tables, validate the written files, and overwrite the store with them.

    Raises:
        ConstraintError: A written row violates a constraint. The existing tables are unchanged.
    """
    customers = _resolve_row_count(spark, data_dir, CUSTOMER, customers)
    products = _resolve_row_count(spark, data_dir, PRODUCT, products)
    orders = _resolve_row_count(spark, data_dir, ORDERS, orders)
    generator = ShopGenerator(spark, seed, load_time)
    tables = {
        CUSTOMER.name: generator.customers(customers),
        PRODUCT.name: generator.products(products),
        ORDERS.name: generator.orders(orders, customers),
        ORDER_ITEM.name: generator.order_items(orders, products),
        # Regenerating the paid orders is cheaper than looking up their dates.
        PAYMENT.name: generator.payments(
            generator.orders(_paid_order_count(orders), customers)
        ),
    }
    warehouse = Warehouse(spark, store_dir)
    drafts = dict(
        zip(
            tables,
            map_concurrently(spark, lambda t: warehouse.draft(t, tables[t]), tables),
        )
    )
    written_dfs = {name: warehouse.read(name, draft) for name, draft in drafts.items()}

    def validate_table(table: Table) -> tuple[Table, AuditResult]:
        strict_table = replace(table, labels=_GENERATED_LABELS.get(table, table.labels))
        return table, audit_table(
            strict_table, lambda required_table: written_dfs[required_table.name]
        )

    audits, drafts[STATISTICS_TABLE] = run_concurrently(
        spark,
        lambda: dict(map_concurrently(spark, validate_table, STORE)),
        lambda: warehouse.draft(STATISTICS_TABLE, quick_profile(written_dfs)),
    )
    if invalid_tables := [
        table.name for table, audit in audits.items() if audit.bad_rows
    ]:
        raise ConstraintError(
            f"generated rows break the constraints of {', '.join(invalid_tables)}"
        )
    truncate_store(warehouse)
    for name, draft in drafts.items():
        warehouse.publish(name, draft)

    distinct_orders = {
        name: pack_bitmaps(df, ["order_id"]).agg(id_count().alias("distinct_orders"))
        for name, df in written_dfs.items()
        if "order_id" in df.columns
    }
    return (
        describe_load(warehouse.read(STATISTICS_TABLE), audits)
        .withColumnRenamed("stored_rows", "row_count")
        .join(union_with_source(distinct_orders), "table_name", "left")
        .select(
            "table_name",
            "row_count",
            "min_key",
            "max_key",
            "distinct_orders",
            "bad_rows",
        )
    )


def _resolve_row_count(
    spark: SparkSession, data_dir: str, table: Table, given: int | None
) -> int:
    return read_table(spark, data_dir, table).count() if given is None else given


def _paid_order_count(orders: int) -> int:
    return orders * 4 // 5
