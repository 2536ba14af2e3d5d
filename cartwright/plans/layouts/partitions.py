"""Jobs that build, read and repartition the month-partitioned order and order line tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, zeroifnull

from cartwright.functions.dates import Period, utc_day
from cartwright.operators.constraints import ConstraintError, audit_table
from cartwright.operators.frames import union_with_source
from cartwright.operators.idsets import id_count, pack_bitmaps
from cartwright.operators.joins import join_dimension
from cartwright.parallel import map_concurrently, run_concurrently
from cartwright.sources.journal import reset_load_history
from cartwright.sources.months import (
    DEFAULT_PARTITION,
    LISTED_MONTHS,
    PARTITION_COLUMN,
    MonthTable,
    month_partition_names,
)
from cartwright.sources.readers import SourceSnapshot, read_table
from cartwright.sources.schema import (
    DATED,
    DATED_ORDER,
    DATED_ORDER_ITEM,
    ORDER_ITEM,
    ORDERS,
    Table,
)
from cartwright.sources.warehouse import Warehouse


def build_dated_facts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Build the dated fact tables, denormalizing each order's date onto its lines.

    Orphaned lines and lines whose price overflows the narrower decimal type are quarantined;
    prices are never clamped. Returns the written order lines.
    """
    warehouse = Warehouse(spark, store_dir)
    orders = read_table(spark, data_dir, ORDERS).withColumn(
        "order_date", utc_day("order_date")
    )
    order_dates = orders.select("order_id", "order_date")
    lines = read_table(spark, data_dir, ORDER_ITEM)
    price = col("unit_price")
    price_type = DATED_ORDER_ITEM.types["unit_price"]
    price_limit = 10 ** (price_type.precision - price_type.scale)
    price_in_range = (price > -price_limit) & (price < price_limit)
    dated_lines = join_dimension(
        lines.filter(price_in_range), order_dates, "order_id"
    ).withColumn("unit_price", price.cast(price_type))
    order_draft, line_draft, in_range_count = run_concurrently(
        spark,
        lambda: warehouse.draft(DATED_ORDER.name, orders),
        lambda: warehouse.draft(
            DATED_ORDER_ITEM.name, dated_lines.select(DATED_ORDER_ITEM.columns)
        ),
        lines.filter(price_in_range).count,
    )

    rejected_by_reason = {"price_too_wide": lines.filter(~price_in_range)}
    # Finding orphans requires a second join, so run it only when the row counts show missing lines.
    if warehouse.read(DATED_ORDER_ITEM.name, line_draft).count() < in_range_count:
        rejected_by_reason["orphan"] = join_dimension(
            lines.filter(price_in_range), order_dates, "order_id", "left_anti"
        )
    quarantine = union_with_source(rejected_by_reason, "reason").select(
        *ORDER_ITEM.columns, "reason"
    )
    warehouse.replace(f"{DATED_ORDER_ITEM.name}-build-quarantine", quarantine)
    warehouse.publish(DATED_ORDER.name, order_draft)
    warehouse.publish(DATED_ORDER_ITEM.name, line_draft)
    return warehouse.read(DATED_ORDER_ITEM.name)


def partition_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    months: Sequence[str] = LISTED_MONTHS,
) -> DataFrame:
    """Write the dated tables with one partition per listed month and return partition statistics.

    Raises:
        ConstraintError: An order's (id, date) key is null or duplicated. Nothing is written.
    """
    audit_result = audit_table(
        DATED_ORDER, lambda table: read_table(spark, data_dir, table)
    )
    if audit_result.bad_rows:
        raise ConstraintError(
            f"{audit_result.bad_rows} dated orders have a null or repeated key"
        )
    warehouse = Warehouse(spark, store_dir)

    def write_and_summarize(table: Table) -> tuple[str, DataFrame]:
        month_table = MonthTable(warehouse, table)
        month_table.replace(SourceSnapshot(spark, data_dir, table), months)
        reset_load_history(warehouse, month_table.name)
        order_bitmaps = pack_bitmaps(
            month_table.read(),
            ["order_id", PARTITION_COLUMN],
            count("*").alias("rows"),
            count_if(isnull("order_date")).alias("undated"),
            *_date_range_aggregates(),
        )
        summary = order_bitmaps.groupBy(PARTITION_COLUMN).agg(
            F.sum("rows").alias("row_count"),
            F.sum("undated").alias("null_dates"),
            id_count().alias("distinct_orders"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        return table.name, month_table.partitions().join(
            summary, PARTITION_COLUMN, "left"
        ).fillna(0)

    return union_with_source(dict(map_concurrently(spark, write_and_summarize, DATED)))


def read_month_range(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    start: str = "2024-07-15",
    end: str = "2024-08-15",
) -> DataFrame:
    """Read order lines from ``start`` up to ``end`` using partition pruning.

    The partitioned table in ``store_dir`` is built or refreshed first.
    """
    period = Period(date.fromisoformat(start), date.fromisoformat(end))
    lines = MonthTable.open(Warehouse(spark, store_dir), DATED_ORDER_ITEM, data_dir)
    return lines.read_period(period)


def split_default_partition(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Split the order lines' default partition by month and return partition statistics."""
    lines = MonthTable.open(Warehouse(spark, store_dir), DATED_ORDER_ITEM, data_dir)
    lines.split_default()
    units = zeroifnull(F.sum("quantity"))
    return (
        lines.read()
        .groupBy(PARTITION_COLUMN)
        .agg(
            count("*").alias("row_count"),
            units.alias("units"),
            *_date_range_aggregates(),
        )
        .withColumn(
            "is_new",
            ~col(PARTITION_COLUMN).isin(
                DEFAULT_PARTITION, *month_partition_names(LISTED_MONTHS)
            ),
        )
    )


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    ]
