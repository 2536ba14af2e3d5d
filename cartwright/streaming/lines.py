"""Tables maintained incrementally from the order line streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from cartwright.operators.constraints import first_value_violation
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import top_per_group
from cartwright.parallel import run_concurrently
from cartwright.plans.reports.products import best_seller_sort_order
from cartwright.sources.months import PARTITION_COLUMN, MonthTable
from cartwright.sources.readers import read_table, stream_table
from cartwright.sources.schema import (
    DATED_ORDER_ITEM,
    ORDER_ITEM,
    PRODUCT,
    STAGED_ORDER_ITEM,
)
from cartwright.sources.warehouse import WriteStep, Warehouse
from cartwright.streaming.runner import (
    IncrementalTable,
    process_available_batches,
    held,
    aggregate_running_totals,
)

ACCEPTED_LINES_TABLE = "accepted_lines"
QUARANTINED_LINES_TABLE = "quarantined_lines"
BEST_SELLERS_TABLE = "partition_best_sellers"


def stream_validate_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate and validate staged lines, routing each to the accepted or quarantine table."""
    warehouse = Warehouse(spark, store_dir)
    products = read_table(spark, data_dir, PRODUCT).select(
        "product_id", lit(True).alias("known")
    )
    lines = stream_table(spark, data_dir, STAGED_ORDER_ITEM, files_per_batch)
    violation = first_value_violation(ORDER_ITEM).when(
        isnull("known"), "unknown_product"
    )
    warehouse.declare(ACCEPTED_LINES_TABLE, ORDER_ITEM.schema)
    warehouse.declare(
        QUARANTINED_LINES_TABLE, ORDER_ITEM.schema.add("outcome", "string")
    )

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        with held(batch_df):
            new_df = batch_df.filter("is_new").drop("is_new")
            joined_df = join_dimension(new_df, products, "product_id", "left")
            accepted_df = joined_df.filter(violation.isNull()).select(
                ORDER_ITEM.columns
            )
            outcomes_df = joined_df.select(
                *ORDER_ITEM.columns, violation.alias("outcome")
            )
            run_concurrently(
                spark,
                lambda: warehouse.append(ACCEPTED_LINES_TABLE, accepted_df, step),
                lambda: warehouse.append(
                    QUARANTINED_LINES_TABLE, outcomes_df.dropna(subset="outcome"), step
                ),
            )

    process_available_batches(
        aggregate_running_totals(lines, ORDER_ITEM.columns),
        warehouse,
        ACCEPTED_LINES_TABLE,
        process_batch,
    )
    accepted_df = warehouse.read(ACCEPTED_LINES_TABLE).withColumn(
        "outcome", lit("accepted")
    )
    return accepted_df.unionByName(warehouse.read(QUARANTINED_LINES_TABLE))


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    k: int = 10,
) -> DataFrame:
    """Append dated lines to month partitions and maintain the top ``k`` products per partition."""
    warehouse = Warehouse(spark, store_dir)
    target = MonthTable(warehouse, DATED_ORDER_ITEM, prefix="live_")
    unit_totals = IncrementalTable(
        warehouse,
        "partition_units",
        StructType.fromDDL(f"{PARTITION_COLUMN} string, product_id long, units long"),
        lambda df: df.groupBy(PARTITION_COLUMN, "product_id").agg(
            F.sum("units").alias("units")
        ),
    )

    def refresh_best_sellers() -> DataFrame:
        top_df = top_per_group(
            unit_totals.read(), [PARTITION_COLUMN], best_seller_sort_order(), k
        )
        fingerprint = f"{unit_totals.name} version={warehouse.version(unit_totals.name).number}; k={k}"
        return warehouse.refresh(
            BEST_SELLERS_TABLE,
            fingerprint,
            lambda: top_df[PARTITION_COLUMN, "position", "product_id", "units"],
        )

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        sales_df = target.route(batch_df).withColumnRenamed("quantity", "units")
        run_concurrently(
            spark,
            lambda: target.append(batch_df, step),
            lambda: unit_totals.add(sales_df, step),
        )
        refresh_best_sellers()

    lines = stream_table(spark, data_dir, DATED_ORDER_ITEM, files_per_batch)
    process_available_batches(lines, warehouse, unit_totals.name, process_batch)
    return refresh_best_sellers()
