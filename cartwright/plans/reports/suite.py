"""Publish the report suite and verify optimized queries against their baselines."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from cartwright.functions.money import TOTAL_TYPE
from cartwright.operators.frames import compare_rows, union_with_source
from cartwright.operators.ranking import (
    SEQUENCE_COLUMN,
    sequence_to_position,
    with_sequence,
)
from cartwright.parallel import run_concurrently
from cartwright.plans.reports import orders, payments, products, revenue, sales
from cartwright.plans.search import scans
from cartwright.sources.readers import input_fingerprint
from cartwright.sources.schema import (
    CUSTOMER,
    DATED,
    DATED_ORDER_ITEM,
    ORDER_ITEM,
    ORDERS,
    PAYMENT,
    PRODUCT,
    Table,
)
from cartwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """A report definition: its function, input tables and sort columns if it is unsorted."""

    run: Callable[..., DataFrame]
    reads: Sequence[Table]
    sort_by: Sequence[str] = ()
    partitioned: bool = False


REPORTS = {
    report.run.__name__: report
    for report in (
        Report(scans.customers_by_email, [CUSTOMER], sort_by=["name", "email"]),
        Report(orders.orders_in_year, [ORDERS]),
        Report(sales.top_cities_by_category, [CUSTOMER, PRODUCT, ORDERS, ORDER_ITEM]),
        Report(sales.sales_by_city, [CUSTOMER, ORDERS]),
        Report(products.top_product_names, [PRODUCT, ORDER_ITEM]),
        Report(products.top_products, [PRODUCT, ORDER_ITEM]),
        Report(orders.latest_orders, [ORDERS]),
        Report(scans.search_products, [PRODUCT]),
        Report(orders.orders_on_day, [ORDERS]),
        Report(payments.payments_by_order_status, [ORDERS, PAYMENT]),
        Report(revenue.revenue_by_status, DATED),
        Report(revenue.revenue_by_status_partitioned, DATED, partitioned=True),
        Report(products.top_products_in_month, [DATED_ORDER_ITEM]),
        Report(
            products.top_products_in_month_partitioned,
            [DATED_ORDER_ITEM],
            partitioned=True,
        ),
    )
}


def run_report_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    reports: Sequence[str] = tuple(REPORTS),
    parameters: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Publish each selected report to its own table and return all rows with their positions.

    Reports already published with the same inputs and parameters are skipped,
    so an interrupted run resumes where it left off.

    Args:
        reports: The names of the reports to run.
        parameters: Options keyed by report name, such as ``{"sales_by_city": {"year": 2025}}``.

    Returns:
        One row per report row: its ``position``, its first column as ``label`` and its last
        as ``measure``.
    """
    parameters = parameters or {}
    if not reports or not REPORTS.keys() >= {*reports, *parameters}:
        raise ValueError(f"choose one or more of these reports: {', '.join(REPORTS)}")
    warehouse = Warehouse(spark, store_dir)
    selected_reports = [name for name in REPORTS if name in reports]
    partitioned_reports = [
        name for name in selected_reports if REPORTS[name].partitioned
    ]

    def publish(*names: str) -> None:
        for name in names:
            options = {"store_dir": warehouse.root} if REPORTS[name].partitioned else {}
            _publish_report(
                warehouse, data_dir, name, {**options, **parameters.get(name, {})}
            )

    # Partitioned reports run sequentially because they share the monthly tables the first builds.
    independent_tasks = [
        partial(publish, name)
        for name in selected_reports
        if name not in partitioned_reports
    ]
    run_concurrently(spark, partial(publish, *partitioned_reports), *independent_tasks)

    report_rows = union_with_source(
        {
            name: _select_label_and_measure(warehouse.read(name))
            for name in selected_reports
        },
        "report",
    )
    return sequence_to_position(report_rows, ["report"]).select(
        "report", "position", "label", "measure"
    )


def _publish_report(
    warehouse: Warehouse, data_dir: str, name: str, options: Mapping[str, Any]
) -> None:
    spark, report = warehouse.spark, REPORTS[name]
    bound_args = inspect.signature(report.run).bind(spark, data_dir, **options)
    bound_args.apply_defaults()

    def build() -> DataFrame:
        df = report.run(*bound_args.args, **bound_args.kwargs)
        return with_sequence(df.orderBy(*report.sort_by) if report.sort_by else df)

    warehouse.refresh(
        name,
        f"{input_fingerprint(spark, data_dir, report.reads)}; {bound_args.kwargs}",
        build,
    )


def _select_label_and_measure(report_df: DataFrame) -> DataFrame:
    fields = [field for field in report_df.schema if field.name != SEQUENCE_COLUMN]
    first, last = fields[0], fields[-1]
    label = col(first.name) if len(fields) > 1 else lit(None)
    measure = col(last.name) if isinstance(last.dataType, NumericType) else lit(None)
    return report_df.select(
        SEQUENCE_COLUMN,
        label.cast("string").alias("label"),
        measure.cast(TOTAL_TYPE).alias("measure"),
    )


def verify_rewrites(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run the baseline and optimized version of each query and report whether the results match.

    Two rewrites are equivalent only on clean data: ``best_sellers`` requires unique product
    names, and ``revenue`` requires every line item to be dated in its order's month.
    """
    store_options = {"store_dir": Warehouse(spark, store_dir).root}
    query_pairs = {
        "year": (orders.orders_in_year_extract, orders.orders_in_year),
        "day": (orders.orders_on_day_trunc, orders.orders_on_day),
        "search": (scans.search_products_ilike, scans.search_products),
        "best_sellers": (products.top_product_names, products.top_products),
        "revenue": (
            revenue.revenue_by_status,
            partial(revenue.revenue_by_status_partitioned, **store_options),
        ),
        "month_top": (
            products.top_products_in_month,
            partial(products.top_products_in_month_partitioned, **store_options),
        ),
    }
    comparisons = {
        query_name: compare_rows(baseline(spark, data_dir), optimized(spark, data_dir))
        for query_name, (baseline, optimized) in query_pairs.items()
    }
    return union_with_source(comparisons, "question")
