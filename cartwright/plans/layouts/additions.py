"""Append new rows to the access tables without modifying their source tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from cartwright.functions.dates import instant, utc_day
from cartwright.operators.constraints import DUPLICATE_KEY, mark_orphans
from cartwright.operators.frames import union_with_source
from cartwright.parallel import map_concurrently, run_concurrently
from cartwright.plans.layouts.access import (
    FEATURED_CATEGORY,
    AccessTable,
    additions_table,
    default_access_tables,
)
from cartwright.plans.loads.feed import load_feeds
from cartwright.plans.loads.imports import LOAD_TIME, csv_feed
from cartwright.plans.loads.target import Feed, LoadTarget
from cartwright.sources.schema import CUSTOMER, ORDERS, PRODUCT, Table


def append_to_access_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    delivery_dir: str | None = None,
    category: str = FEATURED_CATEGORY,
    load_time: str = LOAD_TIME,
) -> DataFrame:
    """Append new customers, products, orders, order lines and payments to the access tables.

    Staged rows and CSV lines are validated with the same rules as their regular loads. Valid
    inserts are stored in ``added_<table>``, and their entries are sorted separately and appended.
    They are then visible to reports and searches that use the same ``store_dir``.

    Args:
        delivery_dir: Directory of the staged tables and CSV lines. Defaults to ``data_dir``.

    Returns:
        One row per table and ``lookup_value`` (leading sort column value) with appended entries,
        giving the count added across all deliveries and the total count. Dates are grouped by day.
    """
    target = _AdditionsTarget(spark, data_dir, store_dir)
    target.feed_dir, warehouse = delivery_dir or data_dir, target.warehouse
    run_concurrently(
        spark,
        lambda: load_feeds(target),
        lambda: target.append(
            CUSTOMER, "import", csv_feed(CUSTOMER, instant(load_time))
        ),
        lambda: target.merge(PRODUCT, "import", _new_products_feed(target)),
    )

    def refresh_and_summarize(table: AccessTable) -> tuple[str, DataFrame]:
        leading_column = table.sort_by[0]
        lookup_value = (
            utc_day(leading_column)
            if leading_column == "order_date"
            else col(leading_column)
        )
        lookup_value = lookup_value.alias("lookup_value")
        added_entries = table.derive(warehouse.read(target.name_of(table.source)))
        added_counts = added_entries.groupBy(lookup_value).agg(
            count("*").alias("rows_added")
        )
        total_counts = (
            table.open(warehouse, data_dir)
            .groupBy(lookup_value)
            .agg(count("*").alias("rows_after"))
        )
        lookup_string = col("lookup_value").cast("string")
        return table.name, added_counts.join(total_counts, "lookup_value").withColumn(
            "lookup_value", lookup_string
        )

    return union_with_source(
        dict(
            map_concurrently(
                spark, refresh_and_summarize, default_access_tables(category)
            )
        )
    )


class _AdditionsTarget(LoadTarget):
    """Load target that writes new rows to separate tables to avoid copying those in ``data_dir``."""

    def name_of(self, table: Table) -> str:
        return additions_table(table).name

    def start(self, table: Table) -> DataFrame:
        return self.source(table).limit(0)

    def current(self, table: Table) -> DataFrame:
        return self.source(table).unionByName(super().current(table))

    def parents(self, table: Table) -> DataFrame:
        """Return the parent rows for foreign key checks.

        Additions are included only for orders, because the imports run concurrently with the
        load rather than before it.
        """
        return self.current(table) if table is ORDERS else self.source(table)


def _new_products_feed(target: LoadTarget) -> Feed:
    """Return the price list feed, rejecting rows that would update a product in the source."""
    product_feed = csv_feed(PRODUCT)

    def validate(df: DataFrame) -> DataFrame:
        parsed = mark_orphans(
            product_feed.check(df), target.source(PRODUCT), "product_id", "is_new"
        )
        rejection_reason = coalesce("fault", when(~col("is_new"), DUPLICATE_KEY))
        return parsed.withColumn("fault", rejection_reason).drop("is_new")

    return replace(product_feed, check=validate)
