"""Row-level loads of the staged feed: load valid rows and quarantine the rest with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cartwright.functions.dates import utc_day
from cartwright.functions.money import total_or_zero
from cartwright.operators.constraints import (
    DUPLICATE_KEY,
    LOADED,
    first_value_violation,
    with_violation,
)
from cartwright.operators.frames import union_with_source
from cartwright.parallel import map_concurrently, run_concurrently
from cartwright.plans.loads.target import (
    Feed,
    LoadTarget,
    get_displaced_keys,
    deduplicate_by_key,
    filter_accepted_rows,
)
from cartwright.sources.journal import Journal
from cartwright.sources.months import PARTITION_COLUMN, MonthTable
from cartwright.sources.schema import (
    ARRIVAL,
    DATED_ORDER,
    FEEDS,
    ORDER_ITEM,
    ORDERS,
    PAYMENT,
    STAGED_ORDER,
    STAGED_ORDER_ITEM,
    STAGED_PAYMENT,
    Table,
)


def load_with_quarantine(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append the staged rows that satisfy all constraints, and return each row's outcome.

    Orders are loaded first, so an item or payment that arrives before its order is not an orphan.
    If the order arrives in a later delivery, that run releases its child rows from quarantine.
    """
    return load_feeds(LoadTarget(spark, data_dir, store_dir))


def load_feeds(target: LoadTarget) -> DataFrame:
    """Load the staged orders, then their items and payments, and return each row's outcome."""
    spark = target.spark

    def load_table(staging_table: Table) -> tuple[str, DataFrame]:
        outcomes_df = target.append(
            FEEDS[staging_table], "load", _build_validated_feed(target, staging_table)
        )
        return staging_table.name, outcomes_df.select("row_id", "outcome")

    order_result, _ = run_concurrently(
        spark,
        lambda: load_table(STAGED_ORDER),
        lambda: target.adopt(ORDER_ITEM, PAYMENT),
    )
    child_results = map_concurrently(
        spark, load_table, [STAGED_ORDER_ITEM, STAGED_PAYMENT]
    )
    return union_with_source(dict([order_result, *child_results]))


def upsert_orders(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert staged orders into the store, keeping the latest valid version of each order."""
    target = LoadTarget(spark, data_dir, store_dir)
    return target.merge(ORDERS, "upsert", _build_validated_feed(target, STAGED_ORDER))


def append_to_month_partitions(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append staged orders to their monthly partitions, deduplicating by order id and day.

    Returns:
        For each partition, the number of rows added and skipped across all runs of this job,
        the row counts before and after those runs, and the current total amount.
    """
    target = LoadTarget(spark, data_dir, store_dir)
    orders = MonthTable.open(target.warehouse, DATED_ORDER, data_dir)
    journal = Journal(target.warehouse, orders.name, "append")
    derived_columns = {
        "day": utc_day("order_date"),
        "fault": first_value_violation(DATED_ORDER),
    }
    feed = Feed(STAGED_ORDER, lambda df: df.withColumns(derived_columns), ARRIVAL)

    def truncate_order_date(df: DataFrame) -> DataFrame:
        return df.withColumn("order_date", col("day"))

    def deduplicate(df: DataFrame) -> DataFrame:
        existing_df = orders.read().withColumnRenamed("order_date", "day")
        return deduplicate_by_key(journal, feed, df, existing_df, ["order_id", "day"])

    def append_pending_rows() -> None:
        pending_df = truncate_order_date(journal.owed_to(orders.name))
        orders.append(
            filter_accepted_rows(pending_df),
            journal.step,
            get_displaced_keys(journal, pending_df, DATED_ORDER.key),
        )

    outcomes_df = target.sort_out(journal, feed, deduplicate, append_pending_rows)
    routed_df = orders.route(truncate_order_date(outcomes_df))
    load_counts = routed_df.groupBy(PARTITION_COLUMN).agg(
        count_if(col("outcome") == LOADED).alias("rows_added"),
        count_if(col("outcome") == DUPLICATE_KEY).alias("rows_skipped"),
    )
    partition_totals = (
        orders.read()
        .groupBy(PARTITION_COLUMN)
        .agg(count("*").alias("rows_after"), F.sum("total_amount").alias("amount"))
    )
    count_columns = ["rows_added", "rows_skipped", "rows_after"]
    rows_before = (col("rows_after") - col("rows_added")).alias("rows_before")
    return (
        orders.partitions()
        .join(load_counts, PARTITION_COLUMN, "left")
        .join(partition_totals, PARTITION_COLUMN, "left")
        .fillna(0, count_columns)
        .select(
            PARTITION_COLUMN,
            rows_before,
            *count_columns,
            total_or_zero("amount").alias("total_amount")
        )
    )


def _build_validated_feed(target: LoadTarget, staging_table: Table) -> Feed:
    return Feed(
        staging_table,
        lambda df: with_violation(df, FEEDS[staging_table], target.parents),
        ARRIVAL,
    )
