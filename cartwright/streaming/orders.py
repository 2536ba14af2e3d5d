"""Tables maintained from the staged order stream, where any order may be redelivered with updates.

Each micro-batch reads only the stored orders near its own ID ranges. Because IDs increase over
time, it scans little more than the orders it updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from cartwright.functions.dates import utc_day
from cartwright.functions.money import total
from cartwright.operators.changes import compute_signed_deltas
from cartwright.operators.frames import union_all
from cartwright.operators.intervals import following_events
from cartwright.operators.joins import join_dimension, prune_to_id_ranges
from cartwright.operators.ranking import last_per_group
from cartwright.plans.reports.payments import is_approved
from cartwright.sources.readers import read_table, stream_table
from cartwright.sources.schema import (
    ARRIVAL,
    CUSTOMER,
    ORDERS,
    PAYMENT_WINDOW_MICROS,
    STAGED_ORDER,
    STAGED_PAYMENT,
)
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import WriteStep, Warehouse
from cartwright.streaming.runner import (
    IncrementalTable,
    process_available_batches,
    held,
    aggregate_running_totals,
)


def stream_current_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest version of each order by arrival time, with its delivery count."""
    warehouse = Warehouse(spark, store_dir)
    version_cols = [*ARRIVAL, *ORDERS.columns[1:]]
    deliveries = (
        stream_table(spark, data_dir, STAGED_ORDER, files_per_batch)
        .filter(isnotnull("order_id"))
        .select("order_id", *version_cols, lit(1).cast("long").alias("delivery_count"))
    )

    def merge_versions(df: DataFrame) -> DataFrame:
        merged = df.groupBy("order_id").agg(
            F.max(struct(*version_cols)).alias("latest"),
            F.sum("delivery_count").alias("delivery_count"),
        )
        return merged.select("order_id", "latest.*", "delivery_count")

    current_orders = IncrementalTable(
        warehouse, "current_orders", deliveries.schema, merge_versions
    )
    process_available_batches(
        deliveries, warehouse, current_orders.name, current_orders.add
    )
    return current_orders.read().select(
        *ORDERS.columns, "received_at", "delivery_count"
    )


def stream_orders_per_day(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count distinct orders, total rows and late rows (received on a later day) per order day."""
    warehouse = Warehouse(spark, store_dir)
    # Aggregate each row twice: by order ID to detect new orders, and by a null ID for daily totals.
    running_totals = aggregate_running_totals(
        stream_table(spark, data_dir, STAGED_ORDER, files_per_batch)
        .dropna(subset=["order_id", "order_date"])
        .withColumn("order_day", utc_day("order_date"))
        .withColumn("order_id", explode(array("order_id", lit(None)))),
        ["order_day", "order_id"],
        count("*").alias("row_count"),
        count_if(utc_day("received_at") > col("order_day")).alias("late_rows"),
    )
    daily_orders = IncrementalTable(
        warehouse,
        "daily_orders",
        StructType.fromDDL(
            "order_day date, order_count long, row_count long, late_rows long"
        ),
        lambda df: df.groupBy("order_day").agg(
            F.sum("order_count").alias("order_count"),
            F.max("row_count").alias("row_count"),
            F.max("late_rows").alias("late_rows"),
        ),
    )
    is_new_order = col("is_new") & isnotnull("order_id")

    def update_daily_counts(batch: DataFrame, step: WriteStep) -> None:
        with held(batch):
            daily_orders.add(
                batch.withColumn("order_count", is_new_order.cast("long")), step
            )

    process_available_batches(
        running_totals, warehouse, daily_orders.name, update_daily_counts
    )
    return daily_orders.read()


def stream_sales_by_city(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running sales per city, retracting an order's previous amount when it is updated."""
    warehouse = Warehouse(spark, store_dir)
    cities = read_table(spark, data_dir, CUSTOMER).select("customer_id", "city")
    orders = stream_table(spark, data_dir, STAGED_ORDER, files_per_batch)
    orders = orders.select("order_id", *ARRIVAL, "total_amount", "customer_id").dropna()
    counted_orders = IncrementalTable(
        warehouse,
        "counted_orders",
        orders.drop("customer_id").withColumn("city", lit("")).schema,
        lambda df: last_per_group(df, ORDERS.key, ARRIVAL),
    )
    sales = IncrementalTable(
        warehouse,
        "running_city_sales",
        StructType.fromDDL("city string, order_count long, total_sales decimal(38,2)"),
        lambda df: df.groupBy("city").agg(
            F.sum("order_count").alias("order_count"),
            total("total_sales").alias("total_sales"),
        ),
    )
    delta_cols = {
        "order_count": col("sign"),
        "total_sales": col("sign") * col("total_amount"),
    }

    def update_sales(batch: DataFrame, step: WriteStep) -> None:
        orders_with_city = join_dimension(batch, cities, "customer_id").drop(
            "customer_id"
        )
        incoming = materialize(counted_orders.fold(orders_with_city))
        deltas = compute_signed_deltas(
            counted_orders.unfolded(), incoming, ORDERS.key, ARRIVAL
        )
        # Write the totals first, because the deltas are computed against the previous versions.
        sales.add(deltas.withColumns(delta_cols), step)
        counted_orders.add(incoming, step)

    process_available_batches(orders, warehouse, sales.name, update_sales)
    return sales.read().filter(col("order_count") > 0)


def stream_order_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match the order and payment streams to determine which orders were paid within three hours.

    A stream-stream outer join requires a watermark, which drops late rows. Instead, both streams
    are appended to an event log, and each micro-batch recomputes matches for the affected orders.
    """
    warehouse = Warehouse(spark, store_dir)
    orders = stream_table(spark, data_dir, STAGED_ORDER, files_per_batch)
    order_events = orders.select("order_id", unix_micros("order_date").alias("time"))
    payments = stream_table(spark, data_dir, STAGED_PAYMENT, files_per_batch).filter(
        is_approved()
    )
    payment_events = payments.select(
        "order_id",
        unix_micros("payment_date").alias("time"),
        col("payment_id").alias("event_id"),
    )
    events = union_all([order_events.dropna(), payment_events.dropna()])
    event_log = IncrementalTable(
        warehouse, "order_payment_log", events.schema, lambda df: df.distinct()
    )
    matches = IncrementalTable(
        warehouse,
        "order_payment_matches",
        StructType.fromDDL(
            "order_id long, order_date timestamp, approved_count long, first_paid_at timestamp, "
            "as_of_batch long"
        ),
        lambda df: last_per_group(df, ["order_id", "order_date"], ["as_of_batch"]),
    )

    def update_matches(batch: DataFrame, step: WriteStep) -> None:
        event_log.add(batch, step)
        history = event_log.unfolded()
        if step.number > 0:
            affected_ids = batch.select("order_id").distinct()
            pruned = prune_to_id_ranges(history, batch, "order_id")
            history = materialize(
                join_dimension(pruned, affected_ids, "order_id", "left_semi")
            )
        is_order = isnull("event_id")
        payment_stats = following_events(
            history.filter(is_order),
            history.filter(~is_order),
            "order_id",
            PAYMENT_WINDOW_MICROS,
        )
        changes = payment_stats.select(
            "order_id",
            timestamp_micros("time").alias("order_date"),
            col("event_count").alias("approved_count"),
            timestamp_micros("first_time").alias("first_paid_at"),
            lit(step.number).cast("long").alias("as_of_batch"),
        )
        matches.add(changes, step)

    process_available_batches(events, warehouse, matches.name, update_matches)
    return matches.read().drop("as_of_batch")
